"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A split pattern cuts a text into pieces, and each piece is encoded by itself.  The pieces a batch of
texts brings anew become rows of (piece, position, token), one for each byte.  A recursive query joins
neighbouring tokens to the merge table, contracts the leftmost pair of the lowest rank in each piece,
and goes on until no piece has a pair left to merge.  Decoding looks up the bytes of each id and strings
them together in order of position.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: How the rank files split a text: contractions, words, numbers and signs with one space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS = "byte_bpe_multi_50k.tiktoken"

#: Pieces of a generation: a Python worker remembers the present generation and the one before.
REMEMBERED = 350_000

#: Bytes of text encoded at once; a longer text is taken by itself.
ENCODED_AT_ONCE = 2_000_000

#: Tokens decoded by one query.
DECODED_AT_ONCE = 1_000_000

#: Bytes beyond which a piece is encoded without a record of every step.
LONG_PIECE = 256

MERGE_SQL = """
WITH RECURSIVE step(piece, tokens) {key} AS (
    SELECT piece, list(token ORDER BY position) FROM start GROUP BY piece
    UNION {all}
    SELECT step.piece, list_concat(list_concat(tokens[:place - 1], [merged]), tokens[place + 2:])
    FROM step JOIN (
        SELECT piece, (min(code) >> 32)::INT AS merged, (min(code) & 4294967295)::BIGINT AS place
        FROM (
            SELECT piece, (merges.merged::BIGINT << 32) + place AS code
            FROM (
                SELECT piece, unnest(tokens[:-2]) AS l, unnest(tokens[2:]) AS r, unnest(range(1, len(tokens))) AS place
                FROM step
            ) AS pairs JOIN merges ON merges.l = pairs.l AND merges.r = pairs.r
        ) GROUP BY piece
    ) AS best ON best.piece = step.piece
)
SELECT piece, arg_min(tokens, len(tokens)) AS tokens FROM step GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT row, string_agg(characters, '') AS characters
FROM (
    SELECT row, characters
    FROM (SELECT row, unnest(ids) AS id, unnest(range(len(ids))) AS position FROM encoded) JOIN vocabulary USING (id)
    ORDER BY row, position
) GROUP BY row ORDER BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (a base64 token and its rank on each line) and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Coder:
    """Encodes and decodes batches of texts, and remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        merges = [
            (ranks[t[:i]], ranks[t[i:]], r)
            for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        ]
        left, right, merged = (pa.array(x, pa.int32()) for x in zip(*merges, strict=True))
        self._load("merges", pa.table({"l": left, "r": right, "merged": merged}))
        # Each byte stands for the character of the same number, so that any bytes make a string.
        characters = pa.array([t.decode("latin-1") for t in ranks])
        self._load("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "characters": characters}))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT)
        self.spaced_out = regex.compile(r" \s|\s ")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _load(self, name: str, rows: pa.Table) -> None:
        self.db.register("loaded", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        self.db.unregister("loaded")

    def _parts(self, text: str) -> list[str]:
        """Parts that can be encoded one by one: a word and what is attached to it, with the space before.

        The split pattern always cuts before a lone space.  Only where spaces meet other white space
        does it need to see the whole text.
        """
        if self.spaced_out.search(text):
            return self.split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]]

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The ids of each text, a null text being empty."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known = self.known
        parts = [self._parts(t or "") for t in texts]
        pieces = {x: self.split.findall(x) for x in self._unknown(parts)}
        self._learn(list(self._unknown(pieces.values())))
        for part, own in pieces.items():
            if part not in known:
                known[part] = b"".join([known[p] for p in own])
        ids = [b"".join(map(known.__getitem__, own)) for own in parts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    def _unknown(self, rows: Iterable[list[str]]) -> set[str]:
        """The strings in ``rows`` that neither generation knows; those of the older one move to the present one."""
        known, older = self.known, self.older
        new = {x for own in rows for x in own if x not in known}
        recalled = {x: older[x] for x in new if x in older}
        known.update(recalled)
        return new.difference(recalled)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the tokens of pieces not met before."""
        raw = [p.encode("utf-8") for p in pieces]
        short = [i for i, b in enumerate(raw) if len(b) <= LONG_PIECE]
        for own, options in ((short, {"key": "", "all": "ALL"}), *(([i], {"key": "USING KEY (piece)", "all": ""}) for i, b in enumerate(raw) if len(b) > LONG_PIECE)):
            if not own:
                continue
            lengths = np.array([len(raw[i]) for i in own])
            starts = np.cumsum(lengths) - lengths
            tokens = self.bytes[np.frombuffer(b"".join([raw[i] for i in own]), np.uint8)]
            self.db.register("start", pa.table({
                "piece": np.repeat(np.arange(len(own), dtype=np.int32), lengths),
                "position": (np.arange(len(tokens)) - np.repeat(starts, lengths)).astype(np.int32),
                "token": tokens,
            }))
            found = self.db.sql(MERGE_SQL.format(**options)).to_arrow_table()["tokens"].combine_chunks()
            self.db.unregister("start")
            ids, ends = found.flatten().to_numpy().astype("<i4").tobytes(), (found.offsets.to_numpy() - found.offsets[0].as_py()) * 4
            for i, a, b in zip(own, ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                self.known[pieces[i]] = ids[a:b]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each row of ids; null for a null row."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        blocks = np.concatenate(([0], np.cumsum(lengths)[:-1])) // DECODED_AT_ONCE if len(lengths) else []
        out: list[bytes | None] = [None if missing else b"" for missing in ids.is_null().to_pylist()]
        for block in np.unique(blocks):
            at = int(np.searchsorted(blocks, block))
            some = ids.slice(at, int(np.searchsorted(blocks, block, "right")) - at)
            self.db.register("encoded", pa.table({"row": np.arange(at, at + len(some), dtype=np.int32), "ids": some}))
            found = self.db.sql(DECODE_SQL).to_arrow_table()
            self.db.unregister("encoded")
            for row, characters in zip(found["row"].to_pylist(), found["characters"].to_pylist(), strict=True):
                out[row] = characters.encode("latin-1")
        return pa.array(out, pa.binary())


def in_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The texts of all batches in blocks of bounded size, so that only one block's ids and bytes are held at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // ENCODED_AT_ONCE)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            yield batch.slice(start, stop - start)


class ByteBpe:
    """Column functions for one vocabulary: ``encode`` (text to ids), ``decode`` (ids to UTF-8 bytes) and ``recode`` (both)."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        shared = spark.sparkContext.broadcast({"ranks": ranks})

        def coder() -> Coder:
            """One for each Python worker: it lives beside the ranks there, and outlasts the task."""
            own = shared.value
            return own.get("coder") or own.setdefault("coder", Coder(own["ranks"]))

        @F.arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in in_blocks(texts):
                yield coder().encode(block.to_pylist())

        @F.arrow_udf("binary")
        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in ids:
                yield coder().decode(batch)

        @F.arrow_udf("ids array<int>, decoded binary")
        def recode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in in_blocks(texts):
                ids = coder().encode(block.to_pylist())
                yield pa.StructArray.from_arrays([ids, coder().decode(ids)], ["ids", "decoded"])

        self._encode, self._decode, self._recode = encode, decode, recode

    def encode(self, text: Column) -> Column:
        """The token ids of a text, without special tokens; empty for a null or empty text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that ids stand for; the text's own UTF-8 bytes if the ids come from ``encode``."""
        return self._decode(ids)

    def recode(self, text: Column) -> Column:
        """Both in one go: a struct of the ids and the bytes decoded from them."""
        return self._recode(text)


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each text and decode the ids again: doc_id, ids and the digests of both.

    n_tokens counts the ids, ids_sha256 hashes the decimal ids joined by commas, and decoded_sha256 the
    decoded bytes.  The rank file is read from ``tokenizer_dir``, or from the folder that the environment
    variable TOKENIZER_DIR names.  Null texts count as empty; repeated rows are repeated in the result;
    other columns are not read.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    bpe = ByteBpe(documents.sparkSession, ranks)
    rows = documents.select("doc_id", bpe.recode(F.col("text")).alias("both")).select("doc_id", "both.*")
    joined = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return rows.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded with the multilingual byte-level vocabulary."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("ids")
