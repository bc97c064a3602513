"""Piece encoding against the model's own library and against all splits. All texts are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

from wagepulse.llm.pieces import PieceModel, add_pieces, decode_pieces, load_pieces, marked_words
from wagepulse.llm.queries import document_pieces


@pytest.fixture(scope="module")
def texts(data_dir):
    import pyarrow.parquet as pq

    rng = random.Random(4)
    parts = [" ", "  ", "the", "ation", "é", "日本", "🙂", "\n", "\t", "12", "()", "    ", "İ", "zz", "un", "able", "\x00"]
    own = ["", " ", "   ", "a  b ", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500))]
    return own + pq.read_table(os.path.join(data_dir, "sf0.001", "documents.parquet")).column("text").to_pylist()


def test_matches_the_library_and_round_trips(spark, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    model = load_pieces()
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate([*texts, None])], "doc_id long, text string, n_pieces string")
    got = add_pieces(rows, model).withColumn("back", decode_pieces(F.col("piece_ids"), model)).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        assert row["back"] == row["text"]
        assert row["piece_ids"] == (None if row["text"] is None else library.encode(row["text"]))
        assert row["n_pieces"] == len(row["piece_ids"] or [])


def test_scores_decide_without_merges():
    rng = random.Random(8)
    pieces = {"".join(rng.choices("ab▁", k=rng.randint(1, 4))) for _ in range(40)} | {"a", "b", "▁"}
    pieces = {p for p in pieces if "▁" not in p[1:]}
    scores = {p: -rng.random() * 9 for p in sorted(pieces)}
    model = PieceModel({p: i for i, p in enumerate(scores)}, scores, list(range(100, 356)), merges=False)

    def best(text):
        if not text:
            return 0.0
        return max(scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores)

    words = ["".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(200)]
    for word, ids in zip(words, model.encode(words).to_pylist()):
        total = sum(list(scores.values())[i] for i in ids)
        assert abs(total - (best("▁" + word) if word else 0.0)) < 1e-9


def test_marked_words():
    assert marked_words("a b") == ["a", "b"] and marked_words("a ") == ["a", ""]
    assert marked_words(" a  b") == ["▁a", "▁b"]


def test_long_runs_of_spaces_and_long_words():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = load_pieces()
    odd = [" " * 100_003 + "end", "  " + "abcdefghi" * 9_000, "x" * 50_000, "a " * 300_000]
    encoded = model.encode(odd)
    assert encoded.to_pylist() == [library.encode(text) for text in odd]
    assert model.decode(encoded).to_pylist() == odd


def test_query_encodes_once_and_keeps_every_row(spark, tmp_path):
    rows = [(1, "Some text", "x"), (1, "Some text", "x"), (2, None, "x"), (3, "", None), (None, " a ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    result = document_pieces(spark, str(tmp_path))
    assert result._jdf.queryExecution().optimizedPlan().toString().count("both(text") == 1
    got = result.collect()
    assert sorted(((r.doc_id, r.decoded) for r in got), key=repr) == sorted(((i, t) for i, t, _ in rows), key=repr)
    assert all(r.n_pieces == (None if r.piece_ids is None else len(r.piece_ids)) for r in got)
    assert document_pieces(spark, f"{tmp_path}/empty").count() == 0
