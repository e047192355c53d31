"""Byte-level BPE encoding and decoding, as SQL that each task runs in its own embedded DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.pretokens import TextEncoder, character_classes
from linkloom.llm.ragged import (
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    owners,
)
from linkloom.llm.rows import packed, unpacked
from linkloom.llm.tasks import Texts, batch_udf, map_texts, slice_by_bytes
from linkloom.llm.vocabulary import Vocabulary

# One row per token of a word, with the token that follows it. A step finds each word's leftmost
# pair of the lowest rank, drops its left row, and puts the merged token into the rows around the
# gap. A word without such a pair is done.
MERGE_SQL = """
WITH RECURSIVE state(word, place, token, following, done) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    SELECT word,
           if(place > chosen.spot, place - 1, place),
           if(place = chosen.spot + 1, chosen.merged, token),
           if(place = chosen.spot - 1, chosen.merged, following),
           chosen.spot IS NULL
    FROM state LEFT JOIN (
        SELECT word,
               arg_min(place, priority + place) AS spot,
               arg_min(merged, priority + place) AS merged
        FROM state JOIN merges ON token = left_token AND following = right_token
        WHERE NOT done
        GROUP BY word
    ) AS chosen USING (word)
    WHERE NOT done AND place IS DISTINCT FROM chosen.spot
)
SELECT word, token FROM state WHERE done ORDER BY word, place
"""

# A token may end inside a character, so the pieces are joined as hex digits.
DECODE_SQL = """
SELECT sequence, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM placed JOIN spellings USING (token)
GROUP BY sequence
"""

TABLES_SQL = """
CREATE TABLE merges AS
SELECT left_token, right_token, rank::BIGINT << 32 AS priority, merged FROM merge_rows;
CREATE TABLE spellings AS SELECT token::INTEGER AS token, hex(bytes) AS digits FROM token_rows;
"""


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text", decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, the whole text under byte-level BPE. Nothing is shuffled.

    With ``decode``, the same task also turns the ids back into the bytes ``decoded``. Special
    strings are ordinary text. Null and empty texts have no tokens; texts and words of any length
    are encoded exactly, and among pairs of equal rank the leftmost merges first. Each row is
    encoded on its own, so repeated rows stay, and an empty table gives an empty one.
    """
    classes = character_classes()
    fields = {"token_ids": "ARRAY<INT>"} | ({"decoded": "BINARY"} if decode else {})

    def encode(batches: Texts) -> Texts:
        with closing(SqlCodec(vocabulary)) as codec:
            encoder = TextEncoder(vocabulary, classes, codec.merge)
            for ids in map(encoder.encode, batches):
                columns = [ids, codec.decode(ids)] if decode else [ids]
                yield pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {kind}" for name, kind in fields.items())
    coded = packed(docs, map_texts(text, encode, schema).alias("coded"))
    return unpacked(coded, {name: F.col("coded")[name] for name in fields})


def decode_ids(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes that the ids spell. Null lists and unknown ids spell nothing."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(SqlCodec(vocabulary)) as codec:
            for lists in batches:
                yield from (codec.decode(lists[part]) for part in slice_by_bytes(lists))

    decoded = batch_udf(decode, "BINARY")
    return rows.withColumn("decoded", decoded(F.array_compact(ids)))


class SqlCodec:
    """An in-memory database with a vocabulary's tables. It uses one thread, as a task should."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = zip(
            ("left_token", "right_token", "rank", "merged"), vocabulary.merges.T
        )
        tokens = {
            "token": np.arange(len(vocabulary.tokens)),
            "bytes": vocabulary.tokens,
        }
        self._database.register("merge_rows", pa.table(dict(merges)))
        self._database.register("token_rows", pa.table(tokens))
        self._database.execute(TABLES_SQL)

    def close(self) -> None:
        self._database.close()

    def merge(self, words: pa.Array) -> pa.Array:
        """The token ids of each word."""
        data, bounds = flatten_bytes(words)
        word, token = owners(bounds), self._byte_ids[data]
        place = np.arange(len(data)) - bounds[word]
        following = np.roll(token, -1)
        following[bounds[1:] - 1] = -1
        symbols = {"word": word, "place": place, "token": token, "following": following}
        merged = self._query(MERGE_SQL, "symbols", symbols)
        return to_list_array(
            merged["token"].to_numpy(), lengths_to_bounds(np.bincount(merged["word"]))
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of token ids."""
        token, bounds = flatten_lists(ids)
        placed = {
            "sequence": owners(bounds),
            "place": np.arange(len(token)),
            "token": token,
        }
        spelled = dict(
            zip(*self._query(DECODE_SQL, "placed", placed).to_pydict().values())
        )
        return pa.array(
            [spelled.get(sequence, b"") for sequence in range(len(ids))], pa.binary()
        )

    def _query(
        self, statement: str, table: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        integers = {name: values.astype(np.int32) for name, values in columns.items()}
        self._database.register(table, pa.table(integers))
        return pa.table(self._database.sql(statement))
