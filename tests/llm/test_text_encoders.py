"""Token counts and piece ids against the libraries that define them, and language accuracy."""

import math
import os
import random
import struct
from collections import Counter

import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cobasket.llm.language import UNKNOWN, language_predictor
from cobasket.llm.sentence_pieces import decoder, with_pieces
from cobasket.llm.token_counts import with_token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "  a  b ", "Don't I'LL stop, 'RE?", "a <|endoftext|> b", "<s> </s> <0x41> <unk>", "é é İ ΑΣ ß",
    "x\x1cy \x85z  w", "日本語 テスト 한국어 🤗🤗", "1234 ٣٤ ½", "\n\n\ttabs\r\n", "\x00\x01", "ab" * 5000,
    " ".join(f"word{i} Thereandback" for i in range(3000)),
]
SCHEMA = "doc_id long, text string, words string, ids string"


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "w", "i") for i, t in enumerate([*texts, *texts[:6]])], SCHEMA)


def test_token_counts_are_those_of_the_library(spark):
    file = os.path.join(FOLDER, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    result = with_token_counts(table(spark), file).collect()
    assert len(result) == len(TEXTS) + 6
    for r in result:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text
    assert with_token_counts(table(spark).limit(0), file).count() == 0


def test_piece_ids_are_those_of_the_library_and_decode(spark):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = with_pieces(table(spark), file)
    for r in encoded.withColumn("back", decoder(spark, file)("piece_ids")).collect():
        assert r.piece_ids == library.encode(r.text or ""), r.text
        assert r.back == (r.text or "")
    assert with_pieces(table(spark).limit(0), file).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ba", "ko", "ti"], "bb": ["sch", "ur", "en"], "cc": ["é", "oux", "le"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts, k=rng.randrange(2, 6))) for _ in range(30)), lang)
        for lang, parts in syllables.items() for i in range(40)
    ]
    rows += [(50, None, "aa"), (51, "12 !", None), (52, "", "bb"), (53, "ба", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language_predictor(docs.where("doc_id < 30"))
    result = docs.where("doc_id >= 30").select("text", "lang", predict("text").alias("p")).collect()
    told = [r for r in result if r.text and r.text[0].isalpha() and r.lang]
    assert sum(r.p.lang_pred == r.lang for r in told) >= 0.95 * len(told)
    assert all(0 <= r.p.score <= 1 for r in result)
    assert [r.p.lang_pred for r in result if r not in told][:3] == [UNKNOWN] * 3
    nothing = language_predictor(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(nothing("text").alias("p")).collect()} == {UNKNOWN}


def brute_force_language(docs, text):
    """Predicts as the module says, from plain dictionaries."""
    words = {lang: Counter(w for t, other in docs if other == lang for w in regex.findall(r"\p{L}+", (t or "").lower()))
             for lang in sorted({lang for _, lang in docs if lang})}

    def parts(word, n):
        return [f"<{word}>"[i : i + n] for i in range(len(word) + 3 - n)]

    def log_frequencies(strings, counts):
        known = set().union(*counts.values())
        found = [s for s in strings if s in known]
        return found and {
            lang: sum(math.log((own[s] + 0.1) / (own.total() + 0.1 * len(known))) for s in found) / len(found)
            for lang, own in counts.items()
        }

    grams = {n: {lang: Counter() for lang in words} for n in range(1, 6)}
    for n, of_size in grams.items():
        for lang, own in words.items():
            for word, times in own.items():
                for part in parts(word, n):
                    of_size[lang][part] += times
    total = dict.fromkeys(words, 0.0)
    tokens = regex.findall(r"\p{L}+", (text or "").lower())
    for word in tokens:
        scores = log_frequencies([word], words)
        for n in range(5, 0, -1):
            scores = scores or log_frequencies(parts(word, n), grams[n])
        for lang, score in (scores or {}).items():
            total[lang] += score
    best = max(total, key=total.get)
    return (best, 1 / sum(math.exp(x - total[best]) for x in total.values())) if tokens else (UNKNOWN, 0.0)


def test_languages_are_those_of_a_plain_scorer(spark):
    rng = random.Random(12)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "éàxyz"}
    docs = [(" ".join("".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(12)), lang)
            for lang, letters in alphabets.items() for _ in range(15)]
    docs += [docs[0], docs[0], ("Abc " * 5000, "aa"), (None, "bb"), ("", "cc"), ("½ ² ① Ⅷ", "cc"), ("de ed", None)]
    asked = [*docs, ("½ ² ① Ⅷ", None), ("dxe hab", None), ("日本", None), ("ed", None), ("D", None)]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in docs], "text string, lang string, score int")
    predict = language_predictor(table)
    for r in spark.createDataFrame([(t,) for t, _ in asked], "text string").select("text", predict("text").alias("p")).collect():
        want = brute_force_language(docs, r.text)
        assert r.p.lang_pred == want[0] and r.p.score == pytest.approx(want[1], abs=1e-4), (r.text or "")[:50]


@pytest.mark.parametrize("text", ["▁a", "a ▁ b"])
def test_a_marker_in_a_text_comes_back_as_a_space(spark, text):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    row = with_pieces(table(spark, [text]), file).select(decoder(spark, file)("piece_ids").alias("back")).first()
    assert row.back == text.replace("▁", " ")


def message(*fields):
    """A protocol buffer message of (number, value) fields."""
    result = b""
    for number, value in fields:
        if isinstance(value, float):
            result += bytes([number << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            result += bytes([number << 3, value])
        else:
            value = value.encode() if isinstance(value, str) else value
            result += bytes([number << 3 | 2, len(value)]) + value
    return result


@pytest.mark.parametrize("plain", [True, False])
def test_a_unigram_model_encodes_as_the_library_does(spark, tmp_path, plain):
    # Made up: few pieces with scores that make the best split differ from the longest pieces.
    scores = {"▁": -2.0, "a": -3.0, "b": -3.1, "c": -3.3, "ab": -4.0, "bc": -4.5, "▁a": -3.5, "▁ab": -7.0, "abc": -9.0, "▁c": -4.1}
    pieces = [message((1, "<unk>"), (2, 0.0), (3, 2)), message((1, "<s>"), (2, 0.0), (3, 3)), message((1, "</s>"), (2, 0.0), (3, 3))]
    pieces += [message((1, piece), (2, score)) for piece, score in scores.items()]
    rules = [(1, "identity"), (3, 1), (4, 0 if plain else 1), (5, 1)]
    data = b"".join(message((1, p)) for p in pieces) + message((2, message((3, 1))), (3, message(*rules)))
    file = tmp_path / "unigram.model"
    file.write_bytes(data)
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = random.Random(6)
    texts = [None, "", " ", "abc", "  ab  c ", *["".join(rng.choices("aabbcc  x", k=rng.randrange(1, 30))) for _ in range(200)]]
    for r in with_pieces(table(spark, texts), str(file), restored="restored").collect():
        assert r.piece_ids == library.encode(r.text or ""), r.text
        assert r.restored == (library.decode(r.piece_ids) == (r.text or "")), r.text


def test_restored_tells_whether_decoding_gives_back_the_text(spark):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = table(spark, [*TEXTS, "a▁b", "▁"]).withColumn("piece_ids", F.lit("old"))
    for r in with_pieces(docs, file, restored="ids").collect():
        assert r.ids == ("▁" not in (r.text or "")), r.text
