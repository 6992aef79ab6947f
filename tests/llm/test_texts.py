"""Operators on single texts against plain Python versions. All texts are made up."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from caseledger.llm import decontaminate, main_text, near_duplicates, packing, quality_model, textscan, token_files
from caseledger.llm.chat import Template
from caseledger.llm.language_id import Compressors
from caseledger.llm.tokens import BatchTokenizer, read_tokenizer

ODD_TEXTS = [None, "", " ", "\n\t\x0b", "one", "A b", "é", "don't, É.!! x1 23", "a\x00b", "İß ΑΣ 日本 😀", "<|endoftext|> a"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("kind, pattern", [(textscan.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
                                           (textscan.NON_SPACE, r"[^\x20\x09-\x0D]+")])
def test_words_are_those_of_the_pattern(kind, pattern, monkeypatch):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab C1é,.\n") for _ in range(rng.randrange(80))) for _ in range(200)]
    data, bounds = textscan.text_buffer(pa.array(texts, pa.string()))
    words = textscan.find_words(data, bounds, kind)
    hashes = {}
    for k, text in enumerate(texts):
        here = range(words.bounds[k], words.bounds[k + 1])
        found = [lowered(bytes(data[words.start[i]: words.end[i]]).decode()) for i in here]
        assert found == re.findall(pattern, lowered(text))
        assert all(hashes.setdefault(w, words.hash[i]) == words.hash[i] for w, i in zip(found, here))
    assert len(set(hashes.values())) == len(hashes)


def test_words_longer_than_a_segment():
    data, _ = textscan.text_buffer(pa.array(["a" * 100 + " b" * 40]))
    cuts = list(textscan.segments(data, textscan.NON_SPACE, 16))
    assert cuts[0][1] > 100 and len(cuts) > 3 and all(data[end - 1] == ord(" ") for _, end in cuts[:-1])


def item_hits(items, text, window):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))

    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        windows = {tuple(theirs[k: k + size]) for k in range(len(theirs) - size + 1)} if size else ()
        for k in range(len(own) - size + 1):
            if tuple(own[k: k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_item_passages_are_found_as_by_brute_force():
    rng = random.Random(2)
    for trial in range(200):
        letters = "ab" if trial % 2 else "abcdé"
        items = [(i, " ".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 12]))))
                 for i in range(rng.randrange(5))]
        window = rng.choice([1, 2, 3, 10])
        texts = [None, "", *(" ".join(rng.choice(letters + "z") for _ in range(rng.randrange(30))) for _ in range(5))]
        found = decontaminate.ItemIndex(items, window).match(pa.array(texts, pa.string())).to_pylist()
        assert [(m["n_words"], m["n_hit"], m["items"]) for m in found] == [item_hits(items, t, window) for t in texts]


def test_ids_are_those_of_whole_texts():
    encoder = BatchTokenizer(read_tokenizer(), end_id=7)
    rng = random.Random(3)
    parts = ["don't", "'s", "S'T", "Ab", "é", "J̌", "≠", "12", ". ", "!!", "'", "\xa0", "\x1c", "\n", "<", "日本", "\x00"]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) for _ in range(8)) for _ in range(1000)]
    for some in (texts, texts[::-1]):  # again, with many pieces remembered
        for at in range(0, len(some), 50):
            ids, bounds = encoder.encode(pa.array(some[at: at + 50], pa.string()))
            for k, text in enumerate(some[at: at + 50]):
                whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
                assert ids[bounds[k]: bounds[k + 1]].tolist() == [*whole, 7]


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (5, 3), (5000, 400), (3000, 70_000)])
def test_coded_ids_round_trip(n, top):
    ids = np.random.default_rng(4).integers(0, top, n).astype(np.uint32)
    assert token_files.decode_ids(n, *token_files.encode_ids(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("histogram", [{}, {10: 5}, {3: 7}, {1: 1}, {9: 4, 1: 4, 5: 3, 10: 2}, {6: 10, 5: 10}])
def test_a_plan_holds_every_piece_once(histogram):
    plan = packing.plan_sequences(histogram, 10, rounds=20)
    held = {}
    for filling, times in plan:
        assert times > 0 and sum(length * n for length, n in filling.items()) <= 10
        for length, n in filling.items():
            held[length] = held.get(length, 0) + n * times
    assert held == histogram


def test_a_plan_is_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(5).lognormal(5.5, 1, 5000).astype(int).clip(1, 2048)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    used = sum(times for _, times in packing.plan_sequences(histogram))
    assert used <= 1.01 * -(-int(lengths.sum()) // 2048)


def test_control_strings_are_escaped_reversibly():
    template, rng = Template(), random.Random(6)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "|im_end|>", "|im_start|>", "\\", "\n", "a"]) for _ in range(6))
        safe = template.escape(text)
        assert "<|im_" not in safe and template.unescape(safe) == text


def page(body):
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""),
    (page("<nav><a>menu</a></nav><article><h1>A &amp; B</h1><p><b>x\n y<br>z<p>.</p><script>var t='</p>'</script>"
          "<div class='ad'>buy<div>now</div></div><p>end</p></article><footer>f</footer>"), "A & B\nx y z\n.\nend"),
    (page("<header>site</header><div id='cookie-notice'>we use</div><main><p>one</p><aside>side</aside><form>mail<input>"
          "</form><p>two</p><section class='comments'><p>first!</p></section></main>"), "one\ntwo"),
    (page(f"<div><a>home</a></div><div></div><div></div><div><p>{'long text ' * 9}</p><p>short</p></div>"
          "<div></div><div></div><div></div><div>(c)</div>"), ("long text " * 9).strip() + "\nshort"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


LONG = ("long text " * 30).strip()


@pytest.mark.parametrize("html, text", [
    (page(f"<article><h3>Read on</h3><p>a teaser</p></article><div><p>{LONG}</p><p>short</p></div>"
          "<article><h3>More</h3><p>another</p></article>"), f"{LONG}\nshort"),
    (page(f"<main><h1>Title</h1><p>by x</p><article><p>{LONG}</p><div><div><div><p>end</p></div></div></div></article>"
          "<article>a teaser</article></main>"), f"Title\nby x\n{LONG}\nend"),
])
def test_marked_elements_are_part_of_the_line_distribution(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (page(f"<div><div><div><h1>Title</h1></div></div></div><div><div><p>{LONG}</p></div></div>"), f"Title\n{LONG}"),
    (page(f"<div><div><p>{LONG}</p></div></div><div><div><div><p>The end.</p></div></div></div>"), f"{LONG}\nThe end."),
])
def test_short_parts_in_nested_containers_stay(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (page(f"<link id='menu-css' href='x'><input class='search-field'><hr class='footer'><article><p>{LONG}</article>"), LONG),
    (page(f"<div class='layout has-sidebar'><article><p>{LONG}</p></article><div class='sidebar'>side</div></div>"), LONG),
    (page(f"<div class='layout has-sidebar'><div><p>{LONG}</p></div><div class='sidebar'>side</div></div>"), LONG),
    (page(f"<form id='search-page'><main><p>{LONG}</p></main></form>"), LONG),
    (page(f"<main><div><div class='ad'>buy</div><div class='ad'>now</div><ul><li class='share'>a<li>b</ul></div><p>{LONG}</main>"),
     f"b\n{LONG}"),
    (page(f"<section><div class='ad'>buy<p>now</section><p>{LONG}</p>"), LONG),
    (page(f"<article><p>{LONG}</p></article><div id='comments'><article class='comment'>{LONG * 3}</article></div>"), LONG),
])
def test_only_side_matter_is_left_out(html, text):
    assert main_text.main_text(html) == text


def test_languages_are_told_apart():
    rng = random.Random(7)
    words = {lang: ["".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(300)]
             for lang, letters in {"aa": "aeioumnk", "bb": "bdgtrsaxz"}.items()}

    def text(lang, n):
        return " ".join(rng.choice(words[lang]) for _ in range(n))

    tools = Compressors({lang: text(lang, 4000).encode() for lang in words})
    assert all(tools.classify(text(lang, 60).upper())[0] == lang for lang in words for _ in range(20))
    assert [tools.classify(t) for t in (None, "", "12 !")] == [("und", 0.0, False)] * 3
    assert tools.classify("é")[0] == "aa"  # a tie goes to the first


def test_quality_is_learned_from_document_labels():
    rng = random.Random(8)

    def passage(bad):
        return " ".join("".join(rng.choice(string.ascii_lowercase) for _ in range(5)) + "###" * bad for _ in range(100))

    labels = [k % 2 for k in range(300)]
    texts = pa.array([" ".join(passage(not good and k == 1) for k in range(3)) for good in labels])
    passages, bounds = quality_model.describe_passages(texts)
    assert np.diff(bounds).tolist() == [3] * 300
    model = quality_model.AttentionModel.fit(passages[: bounds[200]], bounds[:201], np.array(labels[:200], float), steps=150)
    scores = model.score(texts)[200:]
    assert ((scores > 0.5) == np.array(labels[200:])).mean() > 0.97
    odd = model.score(pa.array(ODD_TEXTS, pa.string()))
    assert len(odd) == len(ODD_TEXTS) and ((odd >= 0) & (odd <= 1)).all()


def test_slopes_are_those_of_the_loss():
    rng = np.random.default_rng(9)
    passages, bounds, labels = rng.normal(size=(12, 4)), np.array([0, 3, 4, 9, 12]), np.array([0, 1, 1, 0.0])
    model = quality_model.AttentionModel.fit(passages, bounds, labels, units=3, steps=3)

    def loss():
        p = model._forward(passages, bounds)["p"]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    slopes = model._slopes(passages, bounds, labels)
    for name in ("encode", "attend", "gate", "attention", "score"):
        at = (0,) * model.weights[name].ndim
        before, model.weights[name][at] = loss(), model.weights[name][at] + 1e-6
        assert (loss() - before) / 1e-6 == pytest.approx(slopes[name][at], abs=1e-4)


def test_bands_of_similar_sets_agree():
    rng = np.random.default_rng(10)
    missed = 0
    for size in (6, 7, 12, 40, 300):
        for _ in range(40):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            drop = int(size * 0.15)
            other = one[drop:] if drop else np.unique(np.append(one, rng.integers(0, 1 << 63, 1, dtype=np.uint64)))
            a, b = near_duplicates.band_keys(np.concatenate([one, other]), np.cumsum([0, len(one), len(other)]))
            missed += not (a == b).any()
    assert not missed
