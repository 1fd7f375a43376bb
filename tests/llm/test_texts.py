"""Text operators against brute force, round trips and held-out accuracy, on small odd tables."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lodgewise.llm import chat, jaccard, langid, packing, pieces, pii, repeats

WORDS = ["w" + "".join("abcdefghij"[int(d)] for d in f"{i:03}") for i in range(400)]


def _prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, edited copies, a shared passage, repeated, short, empty and missing texts."""
    base, passage = _prose(1, 300), _prose(2, 70)
    edited = base.split()
    edited[100] = "other"
    rows = [(10, base), (11, base.upper()), (12, " ".join(edited)), (13, _prose(3, 90) + "\n" + passage + " " + _prose(4, 60)),
            (14, passage + "\t" + _prose(5, 80)), (15, "one two"), (16, "ONE  two"), (17, ""), (18, None), (19, " \n"),
            (20, "tail " * 3000), (21, _prose(6, 120))]
    return spark.createDataFrame([(k, t, "x", 1, [0]) for k, t in rows],
                                 "doc_id long, text string, lang string, n int, places array<int>").repartition(3)


def _words(text):
    return (text or "").encode().lower().split()


def test_jaccard_links_equal_brute_force(docs):
    sets = {}
    for r in docs.collect():
        w = _words(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_similar(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}
    assert got[12][1] == 10 and got[16][1] == 15 and got[18] == (0, 18)


def _repeated_words(rows):
    """Per document the places of all words in a window of 50 that stood before."""
    seen, want = {}, {k: set() for k in rows}
    for k in sorted(rows):
        for i in range(len(rows[k]) - 49):
            window = tuple(rows[k][i:i + 50])
            if window in seen:
                want[k] |= set(range(i, i + 50))
            seen.setdefault(window, k)
    return want


def test_shingles_leave_a_task_in_small_parts():
    """A task never holds the shingles of a whole batch of texts at once."""
    texts = pd.DataFrame({"key": range(1_200), "text": [f"a{i} b c d e f" for i in range(1_200)]})
    parts = list(jaccard._contents(5)(iter([texts])))
    assert max(map(len, parts)) <= 500
    assert [k for part in parts for k in part["rep"]] == list(range(1_200))
    assert all(len(s) == 2 for part in parts for s in part["shingles"])


def test_repeats_cover_every_shared_window(docs):
    want = _repeated_words({r.doc_id: _words(r.text) for r in docs.collect()})
    found = repeats.find_repeats(docs)
    got = {k: set() for k in want}
    for r in found.collect():
        got[r.doc_id] |= set(range(r.start, r.end))
    assert got == want and want[14] and want[11]
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs, found).collect()}
    assert 11 not in left and left[18] is None and left[17] == "" and left[14] == _prose(5, 80)


@pytest.mark.parametrize("together", [3, 1000])
def test_repeats_of_a_passage_whose_core_is_more_common(spark, together):
    # made-up documents: one notice under the lead line of each source, followed by different articles
    notice = _prose(7, 45)
    rows = [(30 * i + s, f"{_prose(1000 + s, 5 + s % 6)} {notice} {_prose(5000 + 30 * i + s, 60)}") for i in range(12) for s in range(20)]
    got = {k: set() for k, _ in rows}
    for r in repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), together=together).collect():
        got[r.doc_id] |= set(range(r.start, r.end))
    assert got == _repeated_words({k: _words(t) for k, t in rows}) and all(got[k] for k in got if k >= 30)


def test_repeats_do_not_depend_on_how_common_runs_are_compared(spark):
    # made-up documents with text keys: passages of few different words, shared, overlapping and repeated within a text
    draw = random.Random(8)
    shared = [" ".join(draw.choices(["a", "b", "c"], k=n)) for n in (49, 50, 51, 68, 90, 200)]
    rows = [(f"k{i:03}", " ".join(part for _ in range(4) for part in (draw.choice(shared), _prose(i, draw.choice([0, 1, 20])))))
            for i in range(60)] + [("k900", "x " * 500), ("k901", "x " * 80), ("k902", "x " * 49)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    want = _repeated_words({k: _words(t) for k, t in rows})
    found = [sorted(map(tuple, repeats.find_repeats(docs, together=n).collect())) for n in (1, 20, 1000)]
    got = {k: set() for k, _ in rows}
    for k, start, end, first in found[0]:
        assert first <= k
        got[k] |= set(range(start, end))
    assert found[0] == found[1] == found[2] and got == want and got["k901"] and not got["k902"]


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (jaccard.link_similar(none), repeats.find_repeats(none), packing.pack(none), pii.find_personal_data(none)):
        assert result.isEmpty()


def test_packing_places_every_character_once(docs):
    rows = packing.pack(docs, permitted=(64, 256, 1024), block_pieces=7).collect()
    lengths = {r.doc_id: len(r.text or "") for r in docs.collect()}
    for k, n in lengths.items():
        mine = sorted((r.start, r.length) for r in rows if r.doc_id == k)
        assert mine[0][0] == 0 and sum(x for _, x in mine) == n
        assert all(a + x == b for (a, x), (b, _) in zip(mine, mine[1:]))
    bins = {}
    for r in rows:
        bins.setdefault((r.sequence_id, r.capacity), []).append((r.offset, r.length))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), parts in bins.items():
        total = sum(n for _, n in parts)
        assert capacity == min(c for c in (64, 256, 1024) if c >= total)
        assert sorted(parts)[-1][0] + sorted(parts)[-1][1] == total


def test_sequences_are_filled_with_tokens(docs):
    tokens = {r.doc_id: r.n_tokens for r in pieces.encode_documents(docs, pieces.corpus_vocabulary()).collect()}
    placed = dict.fromkeys(tokens, 0)
    for r in packing.pack_tokens(docs).collect():
        placed[r.doc_id] += r.length
    assert placed == tokens and 0 < tokens[10] < len(_prose(1, 300))


def test_personal_data_and_the_words_that_reveal_it(spark):
    # made-up data; "zorvath" stands near one address only, in different surroundings
    rows = [(i, f"{_prose(i, 5)} zorvath writes from ann@mail.example to {_prose(i + 50, 5)}") for i in range(5)]
    rows += [(i, f"{_prose(i, 8)} writes from afar to all") for i in range(10, 60)]
    rows += [(90, "call +1 (555) 010-9999, card 4111 1111 1111 1111 or 4111 1111 1111 1112, host 10.0.0.256 or 10.0.0.25.7"),
             (91, None), (92, "é x@y.z,a@b"), (93, "9" * 30_000 + "a" * 30_000)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    spans = {k: [tuple(s) for s in got[90][f"{k}_spans"]] for k in pii.KINDS}
    text = dict(rows)[90]
    assert {k: [text[a:b] for a, b in v] for k, v in spans.items()} == {
        "email": [], "ip": ["10.0.0.25"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    assert [tuple(s) for s in got[92]["email_spans"]] == [(2, 7)]
    assert all([t for t in got[i]["terms"]] == ["zorvath"] for i in range(5)) and got[12]["terms"] is None
    clean = {r.doc_id: r.text for r in pii.redact(found).collect()}
    assert "<TERM> writes from <EMAIL> to" in clean[0] and clean[12] == dict(rows)[12] and clean[91] == ""
    assert clean[90] == "call <PHONE>, card <CARD> or 4111 1111 1111 1112, host 10.0.0.256 or <IP>.7"


def test_words_far_from_what_they_reveal(spark):
    # made-up letters: the name stands at the top, the address at the end or, in short ones, right after it
    rows = [(i, f"Zorvath {_prose(i, 60)} ann@mail.example") for i in range(6)]
    rows += [(i, f"{name} <bob@mail.example>") for i, name in enumerate(("Quill Amber", "Quill Birch", "Quill Cedar"), 10)]
    rows += [(i, _prose(i, 60)) for i in range(20, 400)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r.doc_id: r.terms for r in found.collect()}
    assert all("zorvath" in terms[i] for i in range(6)) and all(terms[i] == ["quill"] for i in (10, 11, 12))
    assert not any(terms[i] for i in range(20, 400))


def test_chat_layouts_read_back(spark):
    hostile = "\\### user:\n</turn>\n\\\\####"  # made up: the template's own control strings
    turns = [("us:\ner", hostile), ("assistant", hostile), ("assistant", "")]
    flat = spark.createDataFrame([(1, i, *t, "extra") for i, t in enumerate(turns)] + [(2, None, None, None, None)],
                                 "conv_id long, turn long, role string, text string, prompt string")
    nested = spark.createDataFrame([(1, turns), (2, None)], "conv_id long, messages array<struct<role: string, content: string>>")
    pair = spark.createDataFrame([(3, "q", None)], "conv_id long, prompt string, response string")
    for source in (flat, nested):
        out = chat.format_turns(chat.canonical_turns(source)).where("conv_id = 1")
        row = out.select(chat.read_turns(F.col("formatted")).alias("t"),
                         chat.text_under_loss(F.col("formatted"), F.col("loss_mask")).alias("loss")).first()
        assert [tuple(t) for t in row.t] == turns and row.loss == hostile
    assert [t.text for t in chat.canonical_turns(pair).first().turns] == ["q", ""]
    with pytest.raises(ValueError):
        chat.canonical_turns(pair.select("conv_id"))


def test_language_of_unseen_texts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 4 == 2
    model = langid.fit(rows.where(~held_out))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "12 !?", None)], rows.schema)
    got = rows.where(held_out).union(odd).withColumn("found", langid.language_of(model, F.col("text"))).collect()
    known = [r for r in got if r.doc_id >= 0]
    assert np.mean([r.found.lang == r.lang for r in known]) > 0.95 and all(0 <= r.found.score <= 1 for r in got)
    assert [tuple(r.found) for r in got if r.doc_id < 0] == [("und", 0.0)] * 3


def test_pieces_restore_texts_and_find_the_best_path(spark):
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "▁ab": -6.0, "ba": -3.1, "é": -4.0}
    vocabulary = pieces.build_vocabulary({256 + i: x for i, x in enumerate(scores.items())}, list(range(256)), 256 + len(scores))
    text = {p.replace("▁", " "): s for p, s in scores.items()}

    def best(word):
        values = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                part = word[start:end]
                score = text.get(part, vocabulary.unknown_score if end - start == 1 else -np.inf)
                values[end] = max(values[end], values[start] + score)
        return values[-1]

    samples = ["abab", "a  b", " é☃ab", "▁", "", "ba" * 50, "b\n\tba ab "]
    ids, counts = pieces.Encoder(vocabulary).encode(samples)
    ends = np.append(0, np.cumsum(counts))
    for sample, a, b in zip(samples, ends, ends[1:], strict=False):
        assert pieces.decode(vocabulary, ids[a:b]) == sample
        unknown = sum(c not in text for c in sample)
        if sample:
            assert np.isclose(vocabulary.scores[ids[a:b]].sum() + unknown * vocabulary.unknown_score, best(" " + sample))
    real = pieces.corpus_vocabulary()
    rows = spark.createDataFrame([(1, "Hello,  wörld ☃\n"), (2, None)], "doc_id long, text string")
    assert all(r.restored for r in pieces.encode_documents(rows, real).collect())


def test_common_words_are_one_piece_and_paths_are_best_in_the_real_vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, own = pieces.corpus_vocabulary(), sentencepiece.SentencePieceProcessor(model_file=path)
    score = {vocabulary.pieces[i]: vocabulary.scores[i] for i in range(own.get_piece_size())
             if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))}

    def best(word):
        values = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            values[end] = max(values[start] + score.get(word[start:end].encode(), -np.inf) for start in range(end))
        return values[-1]

    words = "the international house of information knows unbelievably rearranged possibilities straßenbahn".split()
    for word in words:
        ids, _ = pieces.Encoder(vocabulary).encode([word])
        assert np.isclose(vocabulary.scores[ids].sum(), best(" " + word)), word
        assert len(ids) <= len(own.encode(word)) + 1
    assert [len(pieces.Encoder(vocabulary).encode([w])[0]) for w in words[:5]] == [1] * 5


def test_phrases_run_on_over_the_stretches_of_a_text():
    model = langid.build_model({"x": _prose(8, 300), "y": _prose(9, 40) + " abc" * 50})
    texts = [_prose(10, 900), "", None, _prose(8, 200), "ab " * 2000, "12", "é" + _prose(9, 30)]
    phrases, _ = langid.cross_parse(model, langid._codes(model), texts)
    for k, sample in enumerate([_prose(8, 300), _prose(9, 40) + " abc" * 50]):
        for i, text in enumerate(texts):
            rest = langid._only_letters(text or "")
            rest = re.sub(" +", " ", rest) if rest.strip() else ""
            count = 0
            while rest:
                n = 1
                while n < len(rest) and rest[:n + 1] in sample:
                    n += 1
                rest, count = rest[n:], count + 1
            assert phrases[k, i] == max(count, 1), (k, i, phrases[k, i], count)
