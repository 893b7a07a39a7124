"""Each corpus operator on small rows made for the test, with nulls, empty and repeated rows among them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starload.llm.backoff import score_documents
from starload.llm.boosted_trees import fit_trees
from starload.llm.decontamination import LeakRule, align, leaked_items
from starload.llm.exact_duplicates import exact_duplicates
from starload.llm.html_blocks import leaf_blocks
from starload.llm.main_text import extract_main_text, fit_labeller
from starload.llm.mixing import MixRule, mix_sources, mix_weights
from starload.llm.near_duplicates import near_duplicates
from starload.llm.page_layouts import labelled_pages
from starload.llm.quality import fit_quality, score_quality
from starload.llm.repeated_passages import PassageRule, repeated_passages
from starload.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from starload.llm.warc import capture_list, read_archives, write_archives

DOCS = "doc_id long, text string, source string, node string, count long"


def _text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", "x", 7) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies with some words changed, shared passages, odd rows."""
    rng = random.Random(3)
    out = [(i, _text(rng, rng.randint(1, 200))) for i in range(60)]
    for i in range(60, 110):
        words = out[rng.randrange(60)][1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        out.append((i, " ".join(words)))
    passage = _text(rng, 55)
    out += [(i, f"{_text(rng, 30)} {passage} {_text(rng, 30)}") for i in range(110, 114)]
    return out + [(114, None), (115, ""), (116, " \n\t"), (None, "no id here"), (0, out[0][1]), (117, out[5][1].upper())]


def _windows(text, size):
    words = (text or "").lower().split()
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [set(_windows(t, 5)) or {tuple((t or "").lower().split())} - {()} for _, t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    members = defaultdict(list)
    for (i, _), r in zip(texts, root, strict=True):
        members[r] += [i] if i is not None else []
    want = [(i, len(s), min(members[r], default=None)) for (i, _), s, r in zip(texts, sets, root, strict=True)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(_docs(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_exact_duplicates_keep_one_row(spark, texts):
    rows = exact_duplicates(_docs(spark, texts), "greatest").collect()
    groups = defaultdict(list)
    for i, text in texts:
        groups[(text or "").lower()].append(i)
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == len(groups)
    best = {i: (max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == best


@pytest.mark.parametrize("together", [50_000, 3])
def test_repeated_passages_equal_all_windows(spark, texts, together):
    rng = random.Random(4)
    middle, heads, tails = _text(rng, 30), [_text(rng, 22) for _ in range(9)], [_text(rng, 22) for _ in range(9)]
    texts = texts + [(0, f"{rng.choice(heads)} {middle} {rng.choice(tails)} {_text(rng, 5)}") for _ in range(60)]
    texts += [(0, "again " * 120), (0, "again " * 90)]
    rest = _text(rng, 25)
    texts += [(0, "more " * n + rest) for n in (30, 60)] + [(0, f"{rest} {'less ' * n}") for n in (31, 70)]
    texts = [(n, t) for n, (_, t) in enumerate(texts)]
    owners = defaultdict(set)
    for i, text in texts:
        for window in _windows(text, 50):
            owners[window].add(i)
    want = {(i, at + k) for i, t in texts for at, w in enumerate(_windows(t, 50)) if len(owners[w]) > 1 for k in range(50)}
    rows = repeated_passages(_docs(spark, texts), PassageRule(together=together)).collect()
    got = {(r.doc_id, r.start_word + k) for r in rows for k in range(r.n_words)}
    assert got == want and all(r.other_id != r.doc_id for r in rows)


def test_leaks_are_found_when_edited(spark, texts):
    rng = random.Random(8)
    item = _text(rng, 30).split()
    edited = item[:9] + ["other"] + item[10:20] + item[21:]
    docs = [(1, f"{_text(rng, 80)} {' '.join(item)} {_text(rng, 9)}"), (2, " ".join(edited)), (3, _text(rng, 90)), (4, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in leaked_items(_docs(spark, docs), items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1
    assert leaked_items(_docs(spark, docs), items.limit(0)).count() == 0


def test_leaks_equal_aligning_every_pair(spark):
    """Dense edits, short items, a phrase that all items share, and texts in which it stands many times."""
    rng = random.Random(6)
    phrase = "which of these answers is right".split()
    items = [phrase[: rng.randint(0, 6)] + _text(rng, rng.randint(1, 30)).split() for _ in range(30)] + [["one"], ["two", "words"]]
    docs = [_text(rng, 50).split() + phrase * 20 for _ in range(5)]
    for item in items * 4:
        copy, every = [], rng.randint(2, 5)
        for n, word in enumerate(item):
            copy += [[word], ["other"], [word, "added"], []][rng.randint(0, 3) if n % every == 1 else 0]
        docs.append(_text(rng, rng.randint(1, 9)).split() + copy + _text(rng, rng.randint(1, 9)).split())
    numbers = defaultdict(lambda: len(numbers))
    coded = [[np.array([numbers[w] for w in text]) for text in texts] for texts in (docs, items)]
    scores = {(d, i): align(item, doc, 0.5)[0] / len(item) for d, doc in enumerate(coded[0]) for i, item in enumerate(coded[1])}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = leaked_items(_docs(spark, [(i, " ".join(t)) for i, t in enumerate(docs)]), table, LeakRule(least_words=1)).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == pytest.approx({k: v for k, v in scores.items() if v >= 0.5})


def test_leaks_are_found_in_every_copy(spark):
    rng = random.Random(9)
    item = _text(rng, 40).split()
    edited = " ".join("other" if n % 6 == 5 else word for n, word in enumerate(item))
    docs = [(0, " ".join(item)), *((i, edited) for i in range(1, 11)), (11, " ".join(item[:5]) + _text(rng, 60))]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in leaked_items(_docs(spark, docs), items).collect()} == set(range(11))


def test_scores_prefer_known_word_orders(spark):
    docs = [(1, "a b c d"), (2, "a b c d"), (3, "d b a c"), (4, None), (5, "")]
    scores = {r.doc_id: (r.n_words, r.log_score) for r in score_documents(_docs(spark, docs)).collect()}
    assert scores[1] == scores[2] and scores[1][1] > scores[3][1]
    assert scores[4] == scores[5] == (0, None)


def test_token_blocks_and_files_round_trip(spark, texts):
    rng = np.random.default_rng(2)
    for size in (1, 255, 256, 257, 3000):
        ids = np.where(rng.random(size) < 0.05, rng.integers(0, 1 << 32, size), rng.integers(9, 99, size)).astype(np.uint32)
        blocks = encode_blocks(ids)
        starts = np.cumsum([0, *map(len, blocks)])[:-1]
        assert (decode_blocks(b"".join(blocks), starts)[:size] == ids).all()
    from tokenizers import Tokenizer

    from starload.session import work_dir

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(200, "Don't <|endoftext|> ΣΑΣ x\x1cy, co-op. 12,5"), (201, "İ é é ...,")]
    want, start = [], 0
    rows = sorted(texts + odd, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for doc_id, text in rows:
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    files = write_token_files(_docs(spark, texts + odd), path, work_dir(spark, "tokens"))
    assert sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1]) == want


def test_archives_round_trip(spark):
    from starload.session import work_dir

    long = "<p>é" * 30_000
    pages = [(5, "u v", long), (2, None, long), (9, "w", "short"), (1, "w", "short"), (None, "x", None), (3, "y", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = read_archives(write_archives(table, work_dir(spark, "archives")))
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in capture_list(captures).collect()}
    size = len(long.encode())
    assert rows == {
        5: (size, "revisit", 2), 2: (size, "response", None), 9: (5, "response", None), 1: (5, "response", None),
        None: (0, "response", None), 3: (0, "response", None),
    }


def test_mix_keeps_to_its_rule(spark, texts):
    rule = MixRule(most_repeats=1.5)
    words = np.array([900.0, 60, 40])
    _, weights = mix_weights(words, rule)
    assert weights.sum() == pytest.approx(1) and (weights * 1000 / words).max() <= 1.5 + 1e-6
    rows = mix_sources(_docs(spark, texts), rule).collect()
    assert max(r["pass"] for r in rows) <= 1
    assert mix_sources(_docs(spark, texts).limit(0), rule).count() == 0


def test_mix_of_even_sources_nears_its_target(spark):
    def evenness(words, rule):
        _, weights = mix_weights(words, rule)
        return -(weights * np.log(weights)).sum() / np.log(len(words)), (weights * words.sum() / words).max()

    third = np.array([300.0] + [66] * 9)
    even, passes = evenness(third, MixRule(entropy=0.9))
    assert even == pytest.approx(0.9) and passes < 2
    close = np.arange(100.0, 120)
    even, passes = evenness(close, MixRule(entropy=0.9))
    assert 0.9 < even < 0.99 and passes == pytest.approx(2)
    docs = [(i, "word " * (300 if i else 900)) for i in range(3)]
    assert {r.decided_by for r in mix_sources(_docs(spark, docs), MixRule(entropy=0.8)).collect()} == {"entropy"}


def test_mix_keeps_whole_passes_whole(spark):
    docs = spark.createDataFrame([(i, "two words", f"s{i}") for i in range(107)], "doc_id long, text string, source string")
    rows = mix_sources(docs, MixRule(entropy=0.9)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(107)) and {r.decided_by for r in rows} == {"sources"}


def test_mix_keeps_sources_without_words(spark):
    docs = [(0, "a few words", "a"), (1, "", "b"), (2, None, "b"), (3, " ", None)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"), MixRule(entropy=0.9)).collect()
    assert sorted((r.doc_id, r["pass"], r.weight) for r in rows) == [(0, 0, 1.0), (1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)]


def test_quality_learns_held_out_rows(spark):
    rng = random.Random(4)
    texts = [(i, _text(rng, 60) if i % 2 else "BUY!! " * 60) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = _docs(spark, [*texts, (None, None), (500, "")])
    rows = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 202 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.held_out and r.doc_id < 200)
    assert fit_trees(np.zeros((0, 3)), np.zeros(0)).predict(np.zeros((2, 3))).min() > 0.9


def test_main_text_leaves_out_the_frame(spark):
    html = (
        "<nav><li><a href=x>Home</a></nav><script>var a='<p>no</p>'</script><article><h1>A &amp; B</h1><p>One  two\n"
        "three.<p>Four five six.</article><div class=comments><p>Nice page!</p></div><footer>&copy; us"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "", "")], "page_id long, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, fit_labeller(labelled_pages())).collect()}
    assert rows[1][0] == "A & B\n\nOne two three.\n\nFour five six."
    assert rows[2] == rows[3] == ("", 0)
    assert [b.text for b in leaf_blocks("<p>a<b>b</b> c<div>d")] == ["ab c", "d"]
