"""Operators over tables: odd rows, empty tables, extra columns, and results
against plain Python versions. All rows are made up."""

import hashlib
import math
import random
import re
import tempfile
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseledger.llm import (chat, decontaminate, language_id, language_model, near_duplicates, packing, quality_model,
                            quality_rules, token_files)
from caseledger.llm.components import components
from caseledger.llm.tokens import BatchTokenizer, read_tokenizer

DOCS = "doc_id long, text string"


def sentence(rng, n, letters="abcde"):
    return " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, empty, missing, repeated and very long texts."""
    rng = random.Random(1)
    rows = [sentence(rng, rng.randrange(1, 90)) for _ in range(60)]
    rows += [None, "", " \n", "Of " * 40, rows[0], rows[0].upper(), "x###\n" * 30, sentence(rng, 30_000)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns bear names that operators use themselves."""
    return (spark.createDataFrame(list(texts.items()), DOCS).repartition(5)
            .withColumns({c: F.lit("own") for c in ("start", "length", "score", "group", "n_shingles", "half", "words")}))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_rule_counts(docs, texts):
    found = docs.select("doc_id", quality_rules.measures(F.col("text")).alias("m")).select("doc_id", "m.*").collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k: k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_rules_keep_rows_as_they_are(spark, docs, empty):
    good = "The cat sat on the mat and looked at the birds in the garden of our house."
    rows = spark.createDataFrame([(1, good), (2, None), (3, good.upper()), (4, "a # b $ " * 9)], DOCS)
    assert [tuple(r) for r in quality_rules.keep_good(rows).collect()] == [(1, good)]
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty).count() == 0


@pytest.mark.parametrize("item_bytes", [1 << 20, 40])
def test_item_passages_are_removed(spark, docs, texts, empty, item_bytes):
    items = spark.createDataFrame(
        [(1, " ".join(texts[3].split()[:12])), (2, "zz é"), (2, "zz é"), (3, ""), (None, "aaa"), (4, None)],
        "item_id long, text string")
    one = spark.createDataFrame([(100, f"Ünd {sentence(random.Random(2), 20)} ZZ, é! end"), (101, "zz é zz"), (102, None)], DOCS)
    out = {r.doc_id: r.text for r in decontaminate.remove_passages(one, items, item_bytes=item_bytes).collect()}
    assert out == {100: f"Ünd {sentence(random.Random(2), 20)} ! end".replace("aaa", ""), 102: None}
    found = decontaminate.with_matches(docs, items, "m", item_bytes=item_bytes).select("doc_id", "m.n_words", "m.n_hit", "m.items").collect()
    assert {r.doc_id: r.n_words for r in found} == {k: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for k, t in texts.items()}
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in found if r.n_hit}
    expected = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        places = {k for k, word in enumerate(words) if word == "aaa"} | set(range(12) if doc == 3 else ())
        if places:
            expected[doc] = (len(places), [1] if doc == 3 else [])  # "aaa" is an item without an id
    assert len(expected) > 1 and hits == expected
    assert decontaminate.remove_passages(empty, items).count() == 0
    assert decontaminate.remove_passages(docs, items.limit(0)).count() == docs.count()


def test_pieces_fill_sequences_without_gaps(docs, texts, empty):
    encoder = BatchTokenizer(read_tokenizer(), 0)
    pieces = packing.pack(packing.cut_documents(docs, read_tokenizer(), capacity=64), capacity=64, rounds=20).collect()
    for doc, text in texts.items():
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(-(-len(ids) // 64)))
        for p in own:
            part = ids[p.start: p.start + p.length]
            assert p.start == 64 * p.piece and len(part) == p.length
            assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) == p.ids_crc32
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 64
    assert packing.pack(packing.cut_documents(empty, read_tokenizer())).count() == 0


def test_token_files_hold_documents_in_order(spark, docs, texts, empty):
    encoder, start = BatchTokenizer(read_tokenizer(), 2), 0
    path = tempfile.mkdtemp(prefix="caseledger-test-")
    token_files.write_token_files(docs, f"{path}/ids", read_tokenizer())
    found = {r.doc_id: r for r in token_files.read_documents(spark, f"{path}/ids").collect()}
    for doc, text in sorted(texts.items()):
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(ids), crc)
        start += len(ids)
    token_files.write_token_files(empty, f"{path}/none", read_tokenizer())
    assert token_files.read_documents(spark, f"{path}/none").count() == 0


def groups_by_brute_force(texts, similarity):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {doc: (len(s), group[doc]) for doc, s in sets.items()}


@pytest.mark.parametrize("task_shingles", [400_000, 600])
def test_near_duplicates_are_those_of_brute_force(spark, docs, texts, empty, task_shingles):
    rng = random.Random(3)
    made, base = {}, sentence(rng, 150).split()
    for k in range(40):  # copies with one to three changed words, and copies of copies
        copy = list(base if k % 3 else made.get(k + 99, " ".join(base)).split())
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
        made[k + 100] = " ".join(copy)
    everything = texts | made
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), DOCS))
    found = near_duplicates.duplicate_groups(rows, task_shingles=task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(everything, 85)
    if task_shingles > 1000:
        assert near_duplicates.keep_first(docs).columns == docs.columns
        assert near_duplicates.duplicate_groups(empty).count() == 0


def test_copies_of_80_percent_are_dropped_from_the_corpus(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles, of which the copy lacks 18
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:86]))], DOCS)
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, rows, "").collect()] == [1]
    assert near_duplicates.keep_first(rows).count() == 2
    for similarity in (80, 85, 90):
        bands, size = near_duplicates.banding(similarity)
        assert (1 - (similarity / 100) ** size) ** bands <= 3e-6


def test_one_row_of_each_group_is_kept(spark):
    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 120) for _ in range(4))
    rows = [(None, a), (3, a), (2, a), (None, a + " end"), (5, b), (5, b), (5, c), (None, d), (None, d), (7, None), (7, None)]
    table = spark.createDataFrame(rows, DOCS).repartition(3)
    kept = Counter(map(tuple, near_duplicates.keep_first(table).collect()))
    assert kept == Counter([(2, a), (5, b), (5, c), (None, d), (7, None), (7, None)])
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates.duplicate_groups(table).collect())
    assert found == Counter([(None, 2), (3, 2), (2, 2), (None, 2), (5, 5), (5, 5), (5, 5), (None, None), (None, None), (7, 7), (7, 7)])


@pytest.fixture
def no_estimates(spark):
    """Spark sends a table to all tasks only where the code says so."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def plan_of(table):
    return table._jdf.queryExecution().executedPlan().toString()


def test_only_texts_that_meet_are_moved(spark, no_estimates, monkeypatch):
    words = " ".join(f"w{k}" for k in range(120))
    texts = spark.createDataFrame([(1, words), (2, words + " end"), (3, "other words")], "row long, text string")
    meetings = spark.createDataFrame([(1, 1, 0, 0), (2, 1, 0, 0)], "row long, group long, x int, y int")
    for limit, moved in ((near_duplicates.SENT_ROWS, False), (1, True)):
        monkeypatch.setattr(near_duplicates, "SENT_ROWS", limit)
        edges = near_duplicates.met_edges(texts, meetings, 85)
        assert [sorted(e) for e in edges.collect()] == [[1, 2]]
        assert ("SortMergeJoin" in plan_of(edges)) == moved


def test_texts_stay_in_place_when_copies_are_dropped(spark, no_estimates, monkeypatch):
    rng = random.Random(9)
    a, b = (sentence(rng, 120) for _ in range(2))
    rows = spark.createDataFrame([(1, a), (2, a + " end"), (3, b), (4, a)], DOCS)
    for limit, moved in ((near_duplicates.SENT_ROWS, False), (0, True)):
        monkeypatch.setattr(near_duplicates, "SENT_ROWS", limit)
        kept = near_duplicates.keep_first(rows)
        assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
        assert ("SortMergeJoin" in plan_of(kept)) == moved


def test_components(spark):
    rng = random.Random(4)
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if v == old else v for k, v in group.items()}
    alone = {n for n in group if Counter(group.values())[group[n]] == 1}
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, c) for n, c in group.items() if n not in alone)


def test_conversations_are_read_back(spark):
    rows = [(1, 0, "system", "be <|im_end|>\n kind"), (1, 1, "user", "</s>"), (1, 2, "assistant", "<|im_start|>é"),
            (2, 0, "assistant", "first"), (2, 1, None, None), (2, 1, None, None), (3, 0, "a\nb\\n", "<\\|im_end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segment", F.lit(1))
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(turns)).collect()}
    for conv in (1, 2, 3):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        both = "".join(f"{role}\n{text}\n" for role, text in own)
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(own), hashlib.sha256(both.encode()).hexdigest())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.well_ordered for c, r in found.items()} == {1: True, 2: False, 3: False}
    assert chat.digest_conversations(chat.format_conversations(turns.limit(0))).count() == 0


@pytest.mark.parametrize("share, bucket_words", [(1 / 2000, 1_000_000), (0.02, 700)])
def test_scores_prefer_texts_like_the_target(spark, docs, empty, share, bucket_words):
    rng = random.Random(5)
    rows = [(k, sentence(rng, 50, "abc" if k % 2 else "xyz")) for k in range(200)]
    corpus = spark.createDataFrame(rows, DOCS)
    found = language_model.score(corpus, corpus.filter("doc_id % 2 = 1 and doc_id < 150"), share, bucket_words).collect()
    score = {r.doc_id: r.target_loss - r.background_loss for r in found}
    assert len(score) == 200
    assert max(s for k, s in score.items() if k % 2) < min(s for k, s in score.items() if not k % 2)
    odd = language_model.score(docs, docs.filter("doc_id < 9"), share, bucket_words).collect()
    assert len(odd) == docs.count()
    assert {(r.n_tokens, r.target_loss) for r in odd if r.doc_id in (60, 61, 62)} == {(0, 0)}
    assert language_model.score(corpus, empty, share, bucket_words).count() == 200
    assert language_model.score(empty, empty).count() == 0


def losses_by_brute_force(rows, target, half):
    tokens = {doc: re.findall("[a-z0-9]+", text) for doc, text in rows}
    pairs = {doc: list(zip(["", *words], [*words, ""])) for doc, words in tokens.items()}
    size, out = len({w for p in pairs.values() for _, w in p}) + 1, {}
    for doc, own in pairs.items():
        others = [d for d in pairs if half[d] != half[doc]]
        good = [d for d in others if d in target]
        scale = sum(len(pairs[d]) for d in good) / sum(len(pairs[d]) for d in others)
        losses = []
        for seen, factor in ((good, 1), (others, scale)):
            both = Counter(p for d in seen for p in pairs[d])
            word = Counter(w for d in seen for _, w in pairs[d])
            total = factor * sum(word.values())
            losses.append(sum(-math.log((factor * both[h, w] + 50 * (factor * word[w] + 0.5) / (total + size / 2))
                                        / (factor * word[h] + 50)) for h, w in own) / len(own))
        out[doc] = (len(own) - 1, *losses)
    return out


@pytest.mark.parametrize("share, bucket_words", [(1 / 2000, 1_000_000), (0.02, 700), (1, 100)])
def test_losses_count_every_word(spark, share, bucket_words):
    rng = random.Random(9)
    rows = [(k, f"{sentence(rng, 40, 'abc')} rare{k % 9} aaa aaa") for k in range(60)]  # rare words of one length
    corpus = spark.createDataFrame(rows, DOCS)
    half = dict(corpus.select("doc_id", language_model.half()).collect())
    expected = losses_by_brute_force(rows, set(range(0, 60, 3)), half)
    found = language_model.score(corpus, corpus.filter("doc_id % 3 = 0"), share, bucket_words).collect()
    assert {r[0] for r in found} == set(expected)
    assert all(tuple(r)[1:] == pytest.approx(expected[r[0]]) for r in found)


def test_languages_of_a_table(spark, docs, empty):
    rng = random.Random(6)
    rows = [(k, sentence(rng, 80, "aeiou" if k % 2 else "xyztr"), "aa" if k % 2 else "bb") for k in range(60)]
    labelled = spark.createDataFrame(rows + [(99, "text", None), (98, None, "aa")], DOCS + ", lang string")
    samples = language_id.sample_dictionaries(labelled)
    found = labelled.select("lang", language_id.language_of(F.col("text"), samples).alias("l")).filter("doc_id < 60").collect()
    assert all(r.lang == r.l.lang for r in found)
    assert language_id.sample_dictionaries(labelled.limit(0)) == {}
    assert {r.l.lang for r in docs.select(language_id.language_of(F.col("text"), {}).alias("l")).collect()} == {"und"}


def test_quality_of_a_table(spark, docs, empty):
    rng = random.Random(7)
    rows = [(k, sentence(rng, 60) if k % 2 else sentence(rng, 60).replace(" ", "### ")) for k in range(120)]
    corpus = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(81, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.learn_quality(corpus, labels)
    kept = {r.doc_id for r in quality_model.keep_good(corpus, model, 0.7).collect()}
    assert kept == {k for k in range(120) if k % 2}
    assert quality_model.keep_good(docs, model, 0).columns == docs.columns
    assert quality_model.keep_good(empty, model, 0).count() == 0
    assert quality_model.keep_good(corpus, quality_model.learn_quality(corpus, labels.limit(0)), 0.7).count() == corpus.count()  # nothing is known to be bad


def test_a_large_group_of_copies_takes_work_in_proportion(spark):
    moved = []
    for n in (400, 4000):
        groups = spark.range(n).select(F.col("id").alias("row"), F.lit(100).alias("n_shingles"), F.lit(0).alias("group"))
        dealt = near_duplicates.chunked(groups, 2000)
        linked = groups.filter(F.col("row") < n - 4).select(F.col("row").alias("node"), F.lit(0).alias("component"))
        last = near_duplicates.last_meetings(dealt, linked, 2000)
        moved.append(near_duplicates.first_meetings(dealt).count() + last.count())
    assert moved[1] < 15 * moved[0], moved
