"""Every column that the jobs return for stored tables with nulls and repeated
rows, against plain Python versions."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict

import pytest
from test_tables import groups_by_brute_force
from tokenizers import Tokenizer

from caseledger.llm import jobs, quality_rules
from caseledger.llm.tokens import read_tokenizer

WINDOW = 10


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    return {r.doc_id: r.text for r in jobs.read(spark, odd_dir, "documents").collect()}


def crc_of_ids(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_benchmark_overlap(spark, odd_dir, texts):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item in jobs.read(spark, odd_dir, "benchmark").collect():
        own = words(item.text)
        for k in range(max(1, len(own) - WINDOW + 1) if own else 0):
            windows[tuple(own[k: k + WINDOW])].add(item.item_id)
    sizes = {len(w) for w in windows}
    expected = set()
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                found = windows.get(tuple(own[k: k + size]))
                if found:
                    hit.update(range(k, k + size))
                    items |= found
        names = sorted(str(i) for i in items if i is not None)
        expected.add((doc, len(own), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert any(row[-1] for row in expected)
    assert set(map(tuple, jobs.benchmark_overlap(spark, odd_dir).collect())) == expected


def test_sequences_and_token_files(spark, odd_dir, texts):
    encoder = Tokenizer.from_str(read_tokenizer())
    pieces, files, start = set(), set(), 0
    for doc, text in sorted(texts.items()):
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        files.add((doc, start, len(ids) + 1, crc_of_ids([*ids, 2])))
        start += len(ids) + 1
        for k in range(0, len(ids) + 1, 2048):
            part = [*ids, 0][k: k + 2048]
            pieces.add((doc, k // 2048, k, len(part), crc_of_ids(part)))
    packed = jobs.packed_sequences(spark, odd_dir).collect()
    assert {(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in packed} == pieces and len(packed) == len(pieces)
    ends = Counter()
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048
    stored = jobs.token_index(spark, odd_dir).collect()
    assert {(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in stored} == files


def test_rule_quality(spark, odd_dir, texts):
    kept = {r.doc_id for r in quality_rules.keep_good(jobs.read(spark, odd_dir, "documents")).collect()}
    found = jobs.rule_quality(spark, odd_dir).collect()
    assert len(found) == len(texts) and {r.doc_id for r in found if r.kept} == kept
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = [tuple(words[k: k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)})
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_main_texts(spark, odd_dir):
    """The stored pages have one article element without anything else inside."""
    for page in jobs.read(spark, odd_dir, "pages").join(
            jobs.main_texts(spark, odd_dir).select("page_id", "text", "n_chars"), "page_id").collect():
        article = re.search(r"<article.*?</article>", page.html or "", re.S)
        inside = re.sub(r"<(script|style)\b.*?</\1>|<!--.*?-->", "", article[0] if article else "", flags=re.S)
        inside = re.sub(r"<br\b[^>]*>", " ", inside)
        blocks = re.split(r"</?(?:article|h\d|p|div|ul|ol|li|section|blockquote|table|tr|td|pre)\b[^>]*>", inside)
        lines = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in blocks]
        assert page.text == "\n".join(line for line in lines if line)
        assert page.n_chars == len(page.text)


def test_quality_scores(spark, odd_dir, texts):
    good = {r.doc_id: r.quality for r in jobs.read(spark, odd_dir, "labels").collect() if r.quality is not None}
    found = jobs.quality_scores(spark, odd_dir).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    for r in found:
        assert r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    right = [r.predicted == good[r.doc_id] for r in found if r.held_out and r.doc_id in good and texts[r.doc_id]]
    assert sum(right) >= 0.9 * len(right) > 0


def test_languages(spark, odd_dir, texts):
    lang = {r.doc_id: r.lang for r in jobs.read(spark, odd_dir, "documents").collect()}
    found = jobs.languages(spark, odd_dir).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    for r in found:
        assert r.held_out == is_held_out(r.doc_id) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))
    right = [r.lang_pred == lang[r.doc_id] for r in found if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(right) >= 0.95 * len(right) > 0


def test_near_duplicate_groups(spark, odd_dir, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, odd_dir).collect()
             if r.kept == (r.doc_id == r.component_id)}
    assert found == groups_by_brute_force(texts, 85)


def test_language_model_scores(spark, odd_dir, texts):
    found = jobs.language_model_scores(spark, odd_dir).collect()
    assert {r.doc_id for r in found} == set(texts) and len(found) == len(texts)
    assert all(r.score is None or r.score == r.target_loss - r.background_loss for r in found)
