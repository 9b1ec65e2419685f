"""Text operators on small made-up rows, against brute-force versions and on odd input."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.llm import (byte_bpe, components, embeddings, language, line_alignment, packing, passages, quality, queries,
                           repeated_strings, simhash, word_pieces)

RANDOM = random.Random(5)
SENTENCES = [" ".join("".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(2, 7))) for _ in range(9)) + "." for _ in range(60)]
# Columns with names that the operators use inside, which must not get in their way.
CLASHING = "doc_id long, text string, source string, lang string, id long, spans int, lines string, result_key int, node int"


def frame(spark, texts: dict | list, sources=None):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "host", "en", 1, 2, "x", 3, 4) for i, t in rows], CLASHING)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null and empty texts, a null id, repeated rows, ties and a long text."""
    return frame(spark, [(1, None), (2, ""), (3, " \n "), (None, SENTENCES[0]), (None, None), (4, SENTENCES[1]), (4, SENTENCES[1]),
                         (5, " ".join(SENTENCES) * 40), (6, "é" * 300), (7, SENTENCES[1])])


def model() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as file:
        return byte_bpe.model_from_ranks(file.read())


def test_components_of_random_graph(spark):
    edges = [(RANDOM.randrange(60), RANDOM.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(40)] + [(5, None)]
    label = {n: n for e in edges if None not in e for n in e}
    for _ in range(50):
        for a, b in edges:
            if b is not None:
                label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in edges if b is not None and a != b for n in (a, b)}
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, label[n]) for n in linked)


def test_fingerprints_and_groups(spark, odd_docs):
    rows = {r.doc_id: r for r in simhash.simhash_groups(odd_docs).collect() if r.doc_id}
    assert rows[1].fingerprint == rows[2].fingerprint == rows[3].fingerprint == 0
    assert [rows[i].component_id for i in (1, 2, 3, 4, 7)] == [1, 1, 1, 4, 4]
    assert simhash.fingerprint("A b  C\td", 3) == simhash.fingerprint("a B c D", 3)
    kept = simhash.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns and 7 not in {r.doc_id for r in kept.collect()}


def test_hamming_links_match_brute_force(spark):
    seeds = [RANDOM.getrandbits(63) for _ in range(12)]
    values = sorted({s ^ sum(1 << RANDOM.randrange(63) for _ in range(k)) & (2**63 - 1) for s in seeds for k in (0, 1, 1, 2, 3, 4)})
    links = simhash._links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    got = {r.node: r.component for r in components.components(links).collect()}
    label = {v: v for v in values}
    for _ in values:
        for a in values:
            label[a] = min(label[b] for b in values if (a ^ b).bit_count() <= 2)
    assert all(got.get(v, v) == label[v] for v in values)


def test_patience_blocks():
    a, b = list("abcdxyzef"), list("qabcdefxyz")
    blocks = line_alignment.patience_blocks(a, b)
    assert all(a[i:i + n] == b[j:j + n] for i, j, n in blocks)
    assert sum(n for *_, n in blocks) >= 6
    same = [1, 1, 2, 2, 3] * 5
    assert line_alignment.patience_blocks(same, same) == [(0, 0, 25)]
    assert line_alignment.patience_blocks([], same) == []


def test_copied_blocks_go_from_the_later_document(spark):
    block = "\n".join(SENTENCES[:4])
    docs = frame(spark, {1: f"First.\n{block}\nEnd one.", 2: f"{SENTENCES[9]}\n{block.upper()}\n{SENTENCES[10]}", 3: SENTENCES[11]})
    got = {r.doc_id: r for r in line_alignment.drop_copied_lines(docs, lines_col="gone").collect()}
    assert got[1].gone == [] and got[3].gone == [] and got[2].gone == [1, 2, 3, 4]
    assert got[2].text == f"{SENTENCES[9]}\n{SENTENCES[10]}"


def shared_runs(earlier, later, words: dict, min_words: int) -> set[int]:
    """Lines of ``later`` in any run of lines with enough words that ``earlier`` has too, by trying every run."""
    gone = set()
    for j in range(len(later)):
        for i in range(len(earlier)):
            n = 0
            while i + n < len(earlier) and j + n < len(later) and earlier[i + n] == later[j + n]:
                n += 1
            if sum(words[x] for x in later[j:j + n]) >= min_words:
                gone |= set(range(j, j + n))
    return gone


def test_alignment_finds_repeated_and_reordered_blocks(monkeypatch):
    lines = [RANDOM.getrandbits(63) for _ in range(40)]
    words = {x: RANDOM.randint(1, 9) for x in lines}
    cases = []
    for k in range(400):
        pieces = [RANDOM.choices(lines[:40 if k % 2 else 5], k=RANDOM.randint(1, 6)) for _ in range(6)]
        cases.append([np.array(sum(RANDOM.choices(pieces, k=RANDOM.randint(0, 9)), []), np.int64) for _ in range(2)])

    def removed(earlier, later):
        return set(line_alignment._in_blocks(earlier, np.array([words[x] for x in earlier], np.int64),
                                             later, np.array([words[x] for x in later], np.int64), 12))

    expected = [shared_runs(a.tolist(), b.tolist(), words, 12) for a, b in cases]
    assert [removed(a, b) for a, b in cases] == expected and sum(map(bool, expected)) > 100
    monkeypatch.setattr(line_alignment, "patience_blocks", lambda a, b: [])
    assert not any(removed(a, b) for a, b in cases)  # the alignment decides, not the hashes that suggest it


def test_copies_are_found_however_many_documents_have_them(spark):
    long_line, halves = " ".join(SENTENCES[:3]), f"{SENTENCES[4]}\n\n{SENTENCES[5]}\n \n{SENTENCES[6]}"
    texts = {0: f"Top.\n{long_line}\nMiddle.\n{long_line}", 1: " ".join(SENTENCES[7:10]), 2: halves}  # the first has its line twice
    for i in range(3, 183, 3):
        texts |= {i: f"Before {i}.\n{long_line}\n\nAfter {i}.", i + 1: texts[1], i + 2: halves.replace("\n \n", "\n")}
    got = {r.doc_id: r for r in line_alignment.drop_copied_lines(frame(spark, texts), lines_col="gone").collect()}
    assert [got[i].text for i in (1, 2)] == [texts[1], texts[2]]
    for i in range(3, 183, 3):
        assert got[i].text == f"Before {i}.\nAfter {i}." and got[i].gone == [1, 2]
        assert got[i + 1].text == got[i + 2].text == ""


def test_long_text_of_dotted_words_takes_linear_time():
    start = time.perf_counter()
    assert [x[:2] for x in passages.units("a.b.c" * 1_000_000)] == [(0, 5_000_000)]
    assert time.perf_counter() - start < 30


def test_text_without_spaces_is_not_remembered():
    bpe = byte_bpe.byte_bpe(model())
    before = sum(map(len, bpe.words))
    for k in range(300):
        bpe.encode(chr(0x4E00 + k) * 1_000)
    assert sum(map(len, bpe.words)) == before
    counter = word_pieces.PieceCounter(["a"], ["a", "b"])
    assert counter.totals("ab " + "b" * 1_000 + " ab") == (3, 5, 1) and set(counter.known) == {"ab"}


def test_language_from_text_alone_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    judged = language.identify_language(docs.where(held_out), language.fit_text_model(docs.where(~held_out)))
    rows = judged.where("accepted").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.97


def test_column_of_names_is_refused_as_languages(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "'words' as text", "cast(id as string) as lang")
    with pytest.raises(ValueError, match="lang"):
        language.fit_text_model(docs)


def test_repeated_passages_keep_the_first_place(spark):
    passage = " ".join(SENTENCES[20:25])
    docs = frame(spark, {1: f"{SENTENCES[0]} {passage} {SENTENCES[1]}", 2: f"{SENTENCES[2]} {passage} {SENTENCES[3]}", 3: SENTENCES[0]})
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs, spans_col="gone").collect()}
    assert got[1].gone == [] and got[3].gone == []  # one short sentence is not a passage
    assert got[2].text == f"{SENTENCES[2]} {SENTENCES[3]}"
    (span,) = got[2].gone
    assert docs.where("doc_id = 2").first().text[span.start:span.end].strip() == passage


def test_repeated_strings_match_brute_force(spark, monkeypatch):
    base = "".join(RANDOM.choices("abcdef ", k=900))
    texts = {1: base, 2: base[200:420] + "Z" + base[500:560] + "Y" + base[100:260], 3: "q" * 400, 4: base[300:399], 5: None, 6: "", 7: "é" * 90 + base[:150]}
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        want[i] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r.doc_id: bytes(r.kept) for r in repeated_strings.drop_repeated_strings(frame(spark, texts)).collect()}
    assert got == want


def test_embedding_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 24))
    x = np.repeat(centres, 8, axis=0) + random.normal(size=(160, 24)) * np.repeat([0.01, 0.05, 0.15, 0.4], 40)[:, None]
    x[5] = x[3]
    labels = [i % 2 for i in range(160)]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)]
    rows += [(200, None, 1), (201, [0.0] * 24, 1), (202, [float("nan")] * 24, 1), (203, rows[0][1], None), (204, [None] * 24, 0), (0, rows[0][1], 0)]
    got = {r.vec_id: r for r in embeddings.similar_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(160))
    assert near.sum() * 0.98 <= found <= near.sum() and all(got[i].n_links <= near[i].sum() for i in range(160))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205)) and len(got) == 165


def test_word_pieces_match_plain_greedy_search(spark, odd_docs):
    first, inner = ["a", "ab", "abcd", "b", "bc"], ["b", "c", "d", "cde", "bcd", "da"]
    counter = word_pieces.PieceCounter(first, inner)

    def greedy(word: str) -> int:
        n = at = 0
        while at < len(word):
            ends = [e for e in range(at + 1, len(word) + 1) if word[at:e] in (inner if at else first)]
            if not ends:
                return 0
            at, n = ends[-1], n + 1
        return n

    for _ in range(3000):
        word = "".join(RANDOM.choices("abcde", k=RANDOM.randint(1, 9)))
        assert counter.count(word) == greedy(word), word
    got = word_pieces.count_word_pieces(odd_docs, first, inner)
    assert got.count() == odd_docs.count() and got.where("doc_id < 4").agg(F.sum("n_tokens")).first()[0] == 0


def test_byte_bpe_equals_tiktoken_and_round_trips(spark, odd_docs):
    import tiktoken

    definition = model()
    bpe = byte_bpe.ByteBpe(definition)
    ranks = {token: i for i, token in enumerate(bpe.bytes)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = [*"aab  \n\t\r'sx.!?1２½é中　\0😀_-", "'ll", "aaaa", "----", "   ", " the", " word,"]
    for _ in range(3000):
        text = "".join(RANDOM.choices(parts, k=RANDOM.randint(0, 25)))
        ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
        assert ids == plain.encode_ordinary(text), repr(text)
        assert bpe.decode(ids).decode() == text
    text = "é中😀 ok"
    ids = np.frombuffer(bpe.encode(text), "<u4").tolist()
    assert [text[a:b] for a, b in zip(bpe.offsets(text, ids), [*bpe.offsets(text, ids)[1:], None])][-1] == " ok"
    ids = byte_bpe.encode(F.col("text"), definition)
    rows = odd_docs.select("text", byte_bpe.decode(ids, definition).cast("string").alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_null_ids_decode_to_null(spark):
    rows = spark.createDataFrame([(0, [64]), (1, None), (2, []), (3, [65, 66])], "k int, ids array<int>").coalesce(1)
    assert [r.back for r in rows.orderBy("k").select(byte_bpe.decode(F.col("ids"), model()).alias("back")).collect()] == [b"a", None, b"", b"bc"]


def test_texts_are_encoded_once_for_all_columns_made_from_their_ids(spark, sf001, capsys):
    queries.token_round_trip(spark, sf001).explain()
    assert capsys.readouterr().out.count("ids(text") == 1


def test_word_before_a_mark_is_merged_only_once():
    words = byte_bpe.ByteBpe(model()).words
    merged, tokenize = [], words.tokenize
    words.tokenize = lambda match: merged.append(match) or tokenize(match)
    assert words["unheardof,"] == words["unheardof"] + words.marks[","] and words["unheardof."] != words["unheardof,"]
    assert merged == ["\u0120unheardof"]


def test_packing_follows_the_sum_of_squares():
    """Each item is where a plain trial of every open bin puts it."""
    lengths = sorted((RANDOM.randint(1, 20) for _ in range(300)), reverse=True)
    bins, offsets = packing.sum_of_squares(np.array(lengths), 20)
    used: dict[int, int] = {}

    def squares(changed: dict[int, int]) -> int:
        gaps = [20 - x for x in changed.values() if x < 20]
        return sum(gaps.count(g) ** 2 for g in set(gaps))

    for size, chosen, offset in zip(lengths, bins.tolist(), offsets.tolist()):
        fitting = {b: squares(used | {b: x + size}) for b, x in used.items() if x + size <= 20}
        assert offset == used.get(chosen, 0)
        assert fitting[chosen] == min(fitting.values()) if fitting else chosen not in used
        used[chosen] = offset + size


def test_packing_is_gapless_and_close_to_the_least(spark, odd_docs):
    random = np.random.default_rng(2)
    lengths = -np.sort(-random.integers(1, 1025, 4000))
    bins, offsets = packing.sum_of_squares(lengths, 1024)
    assert len(set(bins)) <= 1.012 * -(-lengths.sum() // 1024)
    rows = packing.pack_documents(odd_docs, model()).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 1024
    assert rows[rows.doc_id == 1].length.tolist() == [1]
    assert packing.pack_documents(odd_docs.where("false"), model()).count() == 0


def test_quality_counts_and_common_lines(spark, odd_docs):
    menu = "home news about contact us today"
    docs = frame(spark, {i: menu + "\n" + " ".join(SENTENCES[i % 50:i % 50 + 8]) + f"{i}" for i in range(30)} | {50: (menu + "\n") * 12, 51: "a b c " * 40})
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert all(got[i].kept for i in range(30)) and got[1].n_common_words == 6 and got[0].n_common_words == 0
    assert got[50].n_dup_lines == 11 and got[50].base_failed and got[51].n_repeat_words == 120
    shapes = quality.quality_rules(odd_docs)
    assert shapes.count() == odd_docs.count()
    for row in shapes.join(odd_docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))


def test_language_on_held_out_rows(spark):
    # Made-up words: each language has its own letters, so the right answer is known.
    letters = {"en": "theandoi", "de": "schünerw", "fr": "éauxloiq"}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(RANDOM.choices(letters[lang], k=5)) for _ in range(n))

    rows = [(i, text(lang, 30), lang, "h" if lang == "en" else "www.g.de") for i, lang in enumerate([*letters] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    fitted = language.fit_text_model(docs.where("doc_id < 45"))
    held = language.identify_language(docs.where("doc_id >= 45"), fitted, host=F.col("host")).join(docs, "doc_id")
    assert held.where("language = lang and accepted").count() == 45
    odd = spark.createDataFrame([(1, None, "en-GB"), (2, "", None), (3, "123 ...", "xx"), (None, text("de", 9), "de")], "doc_id long, text string, d string")
    got = {r.doc_id: r for r in language.identify_language(odd, fitted, declared=F.col("d")).collect()}
    assert not (got[1].accepted or got[2].accepted or got[3].accepted) and got[1].language == "en" and got[None].language == "de"
    nothing = language.fit_text_model(docs.where("false"))
    assert language.identify_language(docs, nothing).where("accepted or language is not null").count() == 0


def test_rare_languages_stay_in_the_model(spark):
    # Made-up words: the two languages share no letters.
    rows = [(i, " ".join("".join(RANDOM.choices("theandoi", k=5)) for _ in range(20)), "en") for i in range(3000)]
    rows += [(i, " ".join("".join(RANDOM.choices("ykvlspu", k=5)) for _ in range(20)), "fi") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = language.fit_text_model(docs, sample=40)
    assert fitted[0] == ["en", "fi"]
    got = language.identify_language(docs.where("doc_id >= 2900"), fitted).join(docs, "doc_id")
    assert got.where("text_language = lang").count() == 103


def test_filters_keep_rows_and_columns_of_odd_input(spark, odd_docs):
    for change in (line_alignment.drop_copied_lines, passages.drop_repeated_passages):
        got = change(odd_docs)
        assert got.columns == odd_docs.columns and got.count() == odd_docs.count()
        assert got.where("doc_id is null").count() == 2 and got.where("doc_id = 1 and text is null").count() == 1
        assert change(odd_docs.where("false")).count() == 0
    assert repeated_strings.drop_repeated_strings(odd_docs).count() == odd_docs.count()
    assert simhash.simhash_groups(odd_docs.where("false")).count() == 0
