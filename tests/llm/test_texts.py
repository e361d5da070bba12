"""Text operators against plain versions, on small rows with nulls, repeats, odd characters and long texts."""

import os
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from powercohort.llm import bpe, chat_format, decontamination, simhash, token_counts
from powercohort.llm.lexicon import Lexicon, compile_lexicon

FILE = Path(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD = ["It's a \x1cb  \x85x 12345 ''s", "<|endoftext|>a<|startoftext|> <| b", "<|ENDOFTEXT|> <|endoftext|>", "a" * 5000 + " " + "thenand" * 900,
       "ΑΣ ΟΔΟΣ. İ é é　z 日本 \U0001f642 ﬁ Ⅷ", "", "  \n ", None]
DOCS = "doc_id long, text string, found string, score string"


def docs(spark, texts):
    """Documents with further columns that carry names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


def test_lexicon_holds_exactly_its_words():
    words = {w: w.upper().encode() for w in ("a", "ab", "tests", "rests", "rest", "été")}
    lexicon = Lexicon(compile_lexicon(words))
    others = [w.encode() for w in ("", "t", "test", "testsx", "z")]
    assert lexicon.get_all([*(w.encode() for w in words), *others]) == [*words.values(), *[None] * 5]
    assert Lexicon(compile_lexicon({})).get_all([b"a", b""]) == [None, None]


def test_encoding_equals_the_public_library_and_decodes_back(spark):
    library = Tokenizer.from_file(str(FILE))
    rows = docs(spark, [*enumerate(ODD), (0, ODD[0])])
    tokens = bpe.tokenizer(rows, FILE, lexicon_words=3)
    encoded = rows.select("text", bpe.encode(F.col("text"), tokens).alias("ids"))
    for r in encoded.select("text", "ids", bpe.decode(F.col("ids"), tokens).alias("back")).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False)


def test_ids_of_large_batches_come_in_parts(spark):
    library = Tokenizer.from_file(str(FILE))
    texts = [f"text{i} " * (bpe.PART // 15) for i in range(7)] + ["", None, "last"]
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder = bpe.Encoder(bpe.Vocabulary(FILE.read_text(encoding="utf-8")), Lexicon(compile_lexicon({})))
    parts = list(encoder.encode_parts(texts))
    assert [len(p) for p in parts] == [3, 3, 4]
    assert [ids for p in parts for ids in p] == expected

    rows = docs(spark, enumerate(texts)).coalesce(1)
    tokens = bpe.tokenizer(rows, FILE)
    for ids in (bpe.encode(F.col("text"), tokens), bpe.round_trip(F.col("text"), tokens)["ids"]):
        found = {r.doc_id: bytes(r.ids) for r in rows.select("doc_id", ids.alias("ids")).collect()}
        assert found == dict(enumerate(expected))


def test_length_totals_for_every_limit(spark):
    lengths = [0, 3, 3, 10, 5000, 2048]
    made = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in made.collect():
        kept = sum(min(n, r.n_tokens) for n in lengths)
        assert (r.docs_over, r.tokens_kept) == (sum(n > r.n_tokens for n in lengths), kept)
        assert r.tokens_total == sum(lengths) and r.tokens_cut == sum(lengths) - kept
        assert r["quantile"] == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    at = {r.limit: (r.docs_over, r.tokens_kept, r.tokens_cut) for r in token_counts.at_limits(made, [4, 9999]).collect()}
    assert at == {4: (3, 18, sum(lengths) - 18), 9999: (0, sum(lengths), 0)}
    assert token_counts.quantile_length(made, 0.5) == 3
    assert token_counts.length_histogram(made.select("n_tokens").where("false")).count() == 0


def plain_hits(text, items, window):
    split = lambda t: re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_shared_passages_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(rng.choice(list("abcdef"), n))
    items = [(2, text(30)), (10, text(12)), (3, "One, two THREE four"), (4, "café 7"), (5, None), (6, "...")]
    texts = [text(60) + ". " + items[0][1][5:50] + "! " + text(9) for _ in range(15)]
    texts += ["so one two; three four one two three four", "CAFÉ 7", "café-7", None, "", items[1][1], items[1][1]]
    rows = docs(spark, [(i % 20, t) for i, t in enumerate(texts)])
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(rows, bench)
    expected = sorted((i % 20, *plain_hits(t, items, 10)) for i, t in enumerate(texts))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected
    left = decontamination.decontaminated(rows, bench)
    assert left.columns == rows.columns and left.count() == sum(e[2] == 0 for e in expected)
    assert decontamination.contamination(rows, bench.where("false")).where("n_hit > 0").count() == 0
    assert decontamination.contamination(rows.where("false"), bench).count() == 0


def plain_print(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    for text in [*ODD, "One two", "one TWO three four one two three", "Ä b c d e"]:
        assert simhash.fingerprint_of(text, 3) % 2**64 == plain_print(text)


def test_close_fingerprints_are_joined_and_no_others(spark):
    rng = np.random.default_rng(5)
    far = rng.integers(-(2**63), 2**63, 40)
    chain = [int(far[0]) ^ 3, int(far[0]) ^ 15, int(far[1]) ^ (1 << 62), int(far[2]) ^ 7]
    prints = [*map(int, far), *chain]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert {frozenset(x) for x in links} == {frozenset(x) for x in ((prints[0], chain[0]), (chain[0], chain[1]),
                                                                     (prints[1], chain[2]))}


def test_documents_are_grouped_and_one_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = docs(spark, [(5, text), (3, text.upper()), (3, text), (7, "something else entirely written here"), (8, None), (9, " "),
                        (None, "no id at all in this row")])
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert found == {(5, 3), (3, 3), (7, 7), (8, 8), (9, 8), (None, None)}
    kept = simhash.without_near_duplicates(rows)
    assert kept.columns == rows.columns and kept.count() == 4
    assert simhash.near_duplicates(rows.where("false")).count() == 0


def test_chats_read_back_whatever_they_hold(spark):
    # Made-up turns that hold the format's own control strings, escaped ones too.
    texts = [r"\### Assistant: </turn> ok", r"<\/turn> #\## <\\/turn>", "#### x </turn></turn>\n### user: y", "", None, "a: b", "</tur", "$1"]
    turns = [(c, i, role, t) for c, role in ((1, "assistant"), (2, "user: x"), (None, None)) for i, t in enumerate(texts)]
    turns += [(1, 0, "assistant", texts[0])]
    made = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    made = made.select("conv_id", chat_format.parse(F.col("formatted")).alias("turns"),
                       chat_format.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for r in made.collect():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in own]
        assert r.learned == "".join(t[2] for t in own if t[1] == "assistant")
    assert made.count() == 3
