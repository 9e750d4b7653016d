"""Phrases, byte-pair tokens and their alignment, against plain versions."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import alignment, bpe, collocations

ODD = [None, "", " ", "  a  b ", "a\nb \n c.", "é à  ü's 12½", "日本語 \U0001F600   b", "x" * 3000, "a\x00b\x1cc\u0085d", "▁x ▁ y", "<s> <0x0A> <|endoftext|>it's"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def merged(symbols, merges):
    """Apply each merge in order, from left to right."""
    for a, b in merges:
        out, joined = [], False
        for s in symbols:
            joined = not joined and out[-1:] == [a] and s == b
            out[len(out) - joined :] = [a + b if joined else s]
        symbols = out
    return symbols


def test_automaton_has_the_path_that_the_merges_leave(rng):
    for _ in range(300):
        tokens, merges = list("abc"[: rng.randint(1, 3)]), []
        letters = list(tokens)
        for _ in range(12):
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        codec = bpe.Codec.__new__(bpe.Codec)
        codec.ids, codec.suffix, codec.reach = {t: i for i, t in enumerate(tokens)}, "", bpe.reach_of(tokens)
        codec.packed = {t: i.to_bytes(4, "little") for t, i in codec.ids.items()}
        codec.automaton = bpe.TokenAutomaton(merges)
        for _ in range(10):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 12)))
            assert [tokens[i] for i in np.frombuffer(codec.encode_word(word), "<u4")] == merged(list(word), merges)
    with pytest.raises(ValueError):
        bpe.TokenAutomaton([("a", "b"), ("bc", "a"), ("b", "c")])


def test_results_are_forgotten_only_when_not_asked_for(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 4)
    asked = []
    known = bpe.Remembered(lambda key: asked.append(key) or key.upper())
    assert [known[k] for k in "abacadaeafa"] == list("ABACADAEAFA")
    assert asked == list("abcdef") and len(known) + len(known.before) <= 4


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(spark, prose, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(name))
    texts = ODD + [prose(200).title(), "ΑΣ İ ́a ≠"]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids binary")
    found = bpe.with_decoded_text(bpe.with_token_ids(docs, tokenizer(name)), tokenizer(name))
    for r in found.collect():
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.with_round_trip(docs, tokenizer(name)).orderBy("doc_id").collect() == found.orderBy("doc_id").collect()
    assert bpe.with_token_ids(docs.limit(0), tokenizer(name)).count() == 0


def spans(tokens):
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def aligned(aligner, text):
    """Groups and overlaps of the tokens of a whole text, by their bytes alone."""
    ids_a, ids_b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text or "")
    a, b = [aligner.bytes_a[i] for i in ids_a], [aligner.bytes_b[i] for i in ids_b]
    if not text or not b"".join(a) == b"".join(b) == f" {text}".encode():
        return 0, 0, 0, "", {}
    a, b = spans(a), spans(b)
    cuts = sorted({e for _, e in a} & {e for _, e in b})
    inside = lambda ids, found, low, high: ",".join(str(i) for i, (x, y) in zip(ids, found) if low <= x and y <= high)
    groups = [f"{inside(ids_a, a, low, high)}|{inside(ids_b, b, low, high)}" for low, high in zip([0, *cuts], cuts)]
    links = Counter((i, j) for i, (x, y) in zip(ids_a, a) for j, (u, v) in zip(ids_b, b) if x < v and u < y)
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment(spark, prose):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = alignment.Aligner(*(open(f, "rb").read() for f in files))
    texts = [t[:60] if t else t for t in ODD] + ["The cat's hat, the cat's mat."] * 3 + [prose(30), "The hat"]
    docs = spark.createDataFrame([(i % 13, t, i) for i, t in enumerate(texts)], "doc_id int, text string, count int")
    rows = alignment.with_alignment(docs, *files).select("count", "aligned.*").withColumnRenamed("count", "place")
    found = {r.place: r for r in alignment.with_link_counts(rows).collect()}
    want = [aligned(aligner, t) for t in texts]
    held = Counter(pair for w in want for pair in w[4])
    highest = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    for i, (n_a, n_b, n_groups, groups, links) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, n_groups, groups)
        assert r.n_links == sum(links.values()) and r.count_sum == sum(held[p] * n for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if held[p] == highest[p[0]])
    assert alignment.with_link_counts(rows.limit(0)).count() == 0


def test_texts_are_aligned_part_by_part(monkeypatch):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = alignment.Aligner(*(open(f, "rb").read() for f in files))
    texts = [t or "" for t in ODD] + ["The cat's hat, the cat's mat."] * 3
    plain = lambda rows: [(*r[:4], r[4].tolist(), r[5].tolist()) for r in rows]
    whole = plain(aligner.align(texts))
    monkeypatch.setattr(alignment, "PART", 20)
    monkeypatch.setattr(alignment, "REMEMBERED", 4)
    cut = list(alignment.parts(texts))
    assert sum(cut, []) == texts and all(sum(map(len, part[:-1])) < 20 for part in cut)
    assert plain(r for part in cut for r in aligner.align(part)) == whole


def test_rare_pairs_are_counted_like_frequent_ones(spark, monkeypatch):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, "the hat of the cat " * (i + 1)) for i in range(5)], "doc_id int, text string")
    rows = alignment.with_alignment(docs, *files).select("doc_id", "aligned.*")
    whole = sorted(alignment.with_link_counts(rows).collect())
    monkeypatch.setattr(alignment, "FREQUENT", 2)
    assert sorted(alignment.with_link_counts(rows).collect()) == whole


def best_phrases(docs, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        inside = lambda longer: any(longer[i : i + len(words)] == tuple(words) for i in range(len(longer) - len(words) + 1))
        if any(n >= a and key[0] == lang and len(key) - 1 > len(words) and inside(key[1:]) for key, n in counts.items() if n >= least):
            continue
        n = totals[lang]
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r, n))
    ranked = []
    for lang in sorted(totals):
        own = sorted(x for x in found if x[0] == lang)[:top]
        ranked += [(lang, i, x[3].decode(), -x[2], x[4], x[5], x[6], -x[1]) for i, x in enumerate(own, 1)]
    return ranked


def test_collocations(spark, rng, monkeypatch):
    words = [w for w in "a b c d e f New york CITY é ü the of".split() for _ in range(rng.randint(1, 4))]
    docs = [(rng.choice([None, "en", "en", "de"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", ".", "  "]) for _ in range(rng.randint(0, 80)))) for _ in range(150)]
    docs += [("en", "one two three four five six " * 5), ("fr", None), (None, ""), ("xx", "once only"), *[("de", "x x x x x x x")] * 4]
    df = spark.createDataFrame([(*d, 1, "n") for d in docs], "lang string, text string, n int, phrase string").repartition(3)
    want = best_phrases(docs, 4, 5, 30)
    assert len(want) > 60
    for chunk, tile in ((1 << 19, 512), (300, 4)):
        monkeypatch.setattr(collocations, "CHUNK", chunk)
        monkeypatch.setattr(collocations, "RANGE", chunk)
        monkeypatch.setattr(collocations, "TILE", tile)
        found = collocations.collocations(df, 4, 5, 30).collect()
        assert sorted(tuple(r) for r in found) == want
    assert collocations.collocations(df.limit(0)).count() == 0


def test_pairs_are_counted_in_full_and_sparse_tiles():
    rng = np.random.default_rng(3)
    size = 3 * collocations.TILE
    left, right = np.minimum(rng.geometric(0.01, (2, 60_000)), size - 1)
    first, second, n, place = collocations.count_pairs(left, right, size)
    assert dict(zip(zip(first.tolist(), second.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (first[place] == left).all() and (second[place] == right).all()


def test_chunks_are_told_which_pairs_are_frequent_without_a_row_for_each(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 200)
    df = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(150)))] * 40, "lang string, text string").coalesce(1)
    chunks = collocations.word_chunks(df)
    answers = collocations.frequent_pairs(chunks, 40, 3).collect()
    assert chunks.count() == 20 and len(answers) == 60  # a row for each chunk and range, for 149 pairs in every chunk
    assert sum(len(r.marks) for r in answers) == 20 * 149 and sum(len(r.counts) // 8 for r in answers) == 149
    pairs = collocations.pair_chunks(chunks, 40, 3).selectExpr("explode(pairs) pair").select("pair.*").collect()
    assert len({r.id for r in pairs}) == len(pairs) == 149 and {r.n for r in pairs} == {40}
