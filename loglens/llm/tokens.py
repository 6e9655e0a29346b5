"""Byte-level BPE token ids of texts and back, contracted and ordered by DuckDB inside each task."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from loglens.llm.hashing import slices
from loglens.sources.tables import read_table

#: The split pattern that the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece of PATTERN spans two of these chunks, so a chunk's tokens do not depend on its place.
CHUNK = f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]"

#: A word takes one round per contraction, so longer ones are contracted in parts, which overlap by half of PART_BYTES.
WORD_BYTES = 256
PART_BYTES = 64
#: Parts contracted in one query, which keeps a row for each token and round.
QUERY_PARTS = 1024
#: Chunks whose tokens a worker remembers, about 200 bytes each.
REMEMBERED = 800_000
#: Words contracted in one query, and bytes of text encoded at once; both bound a task's memory.
QUERY_WORDS = 10_000
TEXT_BYTES = 4 << 20

CONTRACT = """
WITH RECURSIVE state AS (
  SELECT word, pos, size, token, 0 AS step FROM letters
  UNION ALL
  SELECT s.word, s.pos, CASE WHEN s.pos = b.pos THEN b.size ELSE s.size END,
         CASE WHEN s.pos = b.pos THEN b.token ELSE s.token END, s.step + 1
  FROM state s JOIN (
    SELECT word, (min(rank) % 4096)::INT AS pos, (min(rank) // 4096)::INT AS token,
           arg_min(size, rank) AS size, arg_min(next_pos, rank) AS next_pos
    FROM (SELECT a.word, m.token::BIGINT * 4096 + a.pos AS rank, a.size + b.size AS size, b.pos AS next_pos
          FROM state a JOIN state b ON a.word = b.word AND b.pos = a.pos + a.size
          JOIN merges m ON m.first = a.token AND m.second = b.token)
    GROUP BY word) b ON s.word = b.word
  WHERE s.pos <> b.next_pos)
SELECT word, list(token ORDER BY pos) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

# The same for parts of long pieces, with all occurrences of the minimum-rank pair at once, leftmost first: of pairs
# that overlap in a row, every other one is contracted.
CONTRACT_PARTS = """
WITH RECURSIVE state AS (
  SELECT word, pos, size, token, 0 AS step FROM letters
  UNION ALL
  SELECT word, pos, CASE WHEN joins THEN size + next_size ELSE size END, CASE WHEN joins THEN pair ELSE token END, step + 1
  FROM (
    SELECT *, lag(joins, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
    FROM (
      SELECT *, least AND row_number() OVER (PARTITION BY word, least, place - nth ORDER BY pos) % 2 = 1 AS joins
      FROM (
        SELECT *, row_number() OVER (PARTITION BY word, least ORDER BY pos) AS nth
        FROM (
          SELECT s.*, m.token AS pair, min(m.token) OVER (PARTITION BY word) AS lowest, coalesce(m.token = lowest, false) AS least
          FROM (SELECT *, row_number() OVER w AS place, lead(token) OVER w AS next_token, lead(size) OVER w AS next_size
                FROM state WINDOW w AS (PARTITION BY word ORDER BY pos)) s
          LEFT JOIN merges m ON m.first = s.token AND m.second = s.next_token))))
  WHERE lowest IS NOT NULL AND NOT gone)
SELECT word, list(token ORDER BY pos) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""


class Codec:
    """The vocabulary of one rank file in an in-process database, with the chunks met so far."""

    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.split, self.chunk = regex.compile(PATTERN), re.compile(CHUNK)
        self.letter = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.size = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.size[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        halves = [(self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t))]
        merges = np.array([h for h in halves if None not in h], np.int32).reshape(-1, 3)
        self._table("merges", {"first": merges[:, 0], "second": merges[:, 1], "token": merges[:, 2]})
        self._table("vocabulary", {"token": pa.array(list(self.ranks.values()), pa.int32()), "bytes": pa.array(list(self.ranks), pa.binary())})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _contract(self, pieces: list[bytes], query: str = CONTRACT) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int32, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        self._table("letters", {
            "word": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "pos": (np.arange(len(raw)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
            "size": np.ones(len(raw), np.int32), "token": self.letter[raw]})
        lists = self.db.sql(query).to_arrow_table().column("tokens").combine_chunks()
        ids, ends = lists.values.to_numpy().astype("<u4").tobytes(), lists.offsets.to_numpy() * 4
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def _contract_long(self, piece: bytes) -> bytes:
        """Tokens of a piece of any length, contracted in parts that overlap.

        A sequence of tokens is right if every two neighbours are. So two parts fit together at any token
        that both have in the same place. Parts without such a token are contracted again as one.
        """
        starts = range(0, max(1, len(piece) - PART_BYTES // 2), PART_BYTES)
        parts = [(a, min(a + PART_BYTES * 3 // 2, len(piece))) for a in starts]
        done: dict[tuple[int, int], np.ndarray] = {}  # place and token, as one number each
        while True:
            new = [part for part in parts if part not in done]
            for i in range(0, len(new), QUERY_PARTS):
                some = new[i : i + QUERY_PARTS]
                for part, ids in zip(some, self._contract([piece[a:b] for a, b in some], CONTRACT_PARTS)):
                    ids = np.frombuffer(ids, "<u4").astype(np.int64)
                    done[part] = (part[0] + np.cumsum(self.size[ids]) - self.size[ids] << 32) + ids
            shared = [np.intersect1d(done[a], done[b], assume_unique=True)[:1] for a, b in zip(parts, parts[1:])]
            if all(map(len, shared)):
                cuts = [-1, *[int(x[0]) for x in shared], np.iinfo(np.int64).max]
                kept = [done[part][(done[part] >= a) & (done[part] < b)] for part, a, b in zip(parts, cuts, cuts[1:])]
                return (np.concatenate(kept) & 0xFFFFFFFF).astype("<u4").tobytes()
            joined = parts[:1]
            for part, same in zip(parts[1:], shared):
                if len(same):
                    joined.append(part)
                else:
                    joined[-1] = joined[-1][0], part[1]
            parts = joined

    def _learn(self, chunks: set[str]) -> None:
        missing = [c for c in chunks if c not in self.known]
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = list(chunks)
        parts = [[p.encode() for p in self.split.findall(c)] for c in missing]
        tokens = {p: self.ranks[p].to_bytes(4, "little") for part in parts for p in part if p in self.ranks}
        rest = {p for part in parts for p in part if p not in tokens}
        short = [p for p in rest if len(p) <= WORD_BYTES]
        for i in range(0, len(short), QUERY_WORDS):
            tokens.update(zip(short[i : i + QUERY_WORDS], self._contract(short[i : i + QUERY_WORDS])))
        tokens.update((p, self._contract_long(p)) for p in rest if len(p) > WORD_BYTES)
        self.known.update((c, b"".join([tokens[p] for p in part])) for c, part in zip(missing, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [self.chunk.findall(t) for t in texts]
        self._learn(set().union(*chunks))
        return [b"".join(map(self.known.__getitem__, part)) for part in chunks]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that the ids stand for, put in order by the database."""
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        self._table("encoded", {"pos": np.arange(len(tokens), dtype=np.int32), "token": tokens})
        spelled = self.db.sql("SELECT bytes FROM encoded JOIN vocabulary USING (token) ORDER BY pos").to_arrow_table()
        spelled = spelled.column("bytes").combine_chunks()
        if len(spelled) != len(tokens):
            raise ValueError("token ids outside the vocabulary")
        ends = np.append(0, np.cumsum([len(i) // 4 for i in ids])).astype(np.int64)
        offsets = np.frombuffer(spelled.buffers()[1], np.int32, len(spelled) + 1, spelled.offset * 4) if len(spelled) else np.zeros(1, np.int32)
        data = spelled.buffers()[2].to_pybytes() if len(spelled) else b""
        return [data[offsets[a] : offsets[b]] for a, b in zip(ends[:-1], ends[1:])]


def _convert(df: DataFrame, source: str, ranks: bytes, **steps) -> DataFrame:
    """Every row as a struct, and one binary column for each step, which takes the values of the one before."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, about 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has its own, so that no worker process keeps one for the stages that follow.
        codec = Codec(shared.value)
        for batch in batches:
            for part, values in slices(batch, "_value", TEXT_BYTES):
                columns = [part.column("row")]
                for step in steps.values():
                    values = step(codec, values)
                    columns.append(pa.array(values, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["row", *steps])
        codec.db.close()

    packed = df.select(F.struct("*").alias("row"), F.col(source).alias("_value"))
    schema = StructType([packed.schema["row"]])
    for name in steps:
        schema.add(name, BinaryType())
    return packed.mapInArrow(run, schema)


def _encode(codec: Codec, texts: list[bytes]) -> list[bytes]:
    return codec.encode([t.decode("utf-8", "replace") for t in texts])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A rank file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``(row, ids)``: every input row as a struct, and its text's token ids.

    ``ids`` is binary, little-endian unsigned 32-bit integers. Each match of PATTERN is contracted
    alone, lowest rank first; special tokens are ordinary text. Null and empty texts give no ids. An
    empty table gives an empty result; the packed row keeps columns of any name.
    """
    return _convert(df, text_col, ranks, ids=_encode)


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``(row, decoded)``: every input row as a struct, and the bytes its token ids stand for (null: none)."""
    return _convert(df, ids_col, ranks, decoded=Codec.decode)


def encode_and_decode(df: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``(row, ids, decoded)``: ``encode_texts`` and then ``decode_ids`` of its ids, in one task."""
    return _convert(df, text_col, ranks, ids=_encode, decoded=Codec.decode)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    done = encode_and_decode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_ranks())
    return done.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
