"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a token list is not the same as encoding the truncated text: a shorter text may merge
differently, and may even need more tokens. However, a sequence of pieces is the byte-pair encoding
of its text if and only if every adjacent pair, encoded in isolation, yields the same two pieces.
So exactly one piece ending at a given position can follow the preceding prefix's last piece, and

    count[end] = count[end - len(piece)] + 1.

Each step depends only on the few earlier positions where an incomplete piece may start. These form
the automaton state, and transitions are memoised, so most characters cost one lookup. The state
resets between characters that no piece spans, so many segments can be processed at once.

A text's prefix table stores ``count[end] - count[end - 1]`` as one signed byte per code point.
Truncation and token budget queries then use the table without calling the tokenizer.
"""

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from viewtally.llm.support.automaton import LazyAutomaton
from viewtally.llm.support.expressions import or_empty

_SPACE_MARK = "▁"
_PRIVATE_USE = range(0xF0000, 0xFFFFE)
_CODE_POINTS = 0x110000
_MAX_CACHE_ENTRIES = 250_000
_SEGMENT_CHARS = 250
_BYTES_PER_BATCH = 1 << 20

# A candidate start position for the last piece of a longer prefix: the text since that position,
# the last piece of the preceding prefix, and that prefix's token count minus the current count.
Opening = tuple[str, str, int]


class PrefixCounter:
    """Builds prefix tables for a SentencePiece BPE model with byte fallback.

    Models that normalise their input, other than by adding the leading space, are rejected.
    """

    def __init__(self, model: bytes, cache_size: int = _MAX_CACHE_ENTRIES):
        self._encoder = encoder = SentencePieceProcessor(model_proto=model)
        preserves_input = (
            encoder.normalize(" ﬁA  ").replace(_SPACE_MARK, " ") == "  ﬁA  "
        )
        if not (preserves_input and encoder.is_byte(encoder.piece_to_id("<0x00>"))):
            raise ValueError(
                "need a model with byte fallback and without normalisation"
            )
        self._ids = {
            encoder.id_to_piece(n).replace(_SPACE_MARK, " "): n
            for n in range(encoder.vocab_size())
            if not (
                encoder.is_control(n) or encoder.is_unknown(n) or encoder.is_byte(n)
            )
        }
        self._unfinished = {
            piece[:n] for piece in self._ids for n in range(1, len(piece))
        }
        self._inner_pairs = {
            part[-2:] for part in (*self._ids, *self._unfinished) if len(part) > 1
        }
        mergeable_chars = sorted(set("".join(self._inner_pairs)))
        self._symbols = np.zeros(_CODE_POINTS, np.uint16)
        self._symbols[list(map(ord, mergeable_chars))] = range(
            1, len(mergeable_chars) + 1
        )
        self._joins = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        for first, second in self._inner_pairs:
            self._joins[self._symbols[ord(first)], self._symbols[ord(second)]] = True
        # An out-of-vocabulary character stops the model's leading space from merging with a pair.
        self._barrier = next(
            chr(code) for code in _PRIVATE_USE if chr(code) not in self._ids
        )
        self._barrier_tokens = len(encoder.encode(self._barrier))
        self._stay_apart = lru_cache(cache_size)(self._encodes_as_given)
        self._recurrence = LazyAutomaton((("", "", 0),), self._advance, cache_size)

    def tables(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token count deltas, as one signed byte per code point."""
        joined = "".join(f" {text}" for text in texts).replace(_SPACE_MARK, " ")
        codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        offsets = np.cumsum([0, *(1 + len(text) for text in texts)])
        deltas = self._recurrence.run(
            codes, np.union1d(offsets[:-1], self._fresh_starts(codes))
        )
        # Attribute the leading space's delta to the first character.
        space_offsets = offsets[:-1][np.diff(offsets) > 1]
        deltas[space_offsets + 1] += deltas[space_offsets]
        return [deltas[start + 1 : end].tobytes() for start, end in pairwise(offsets)]

    def _fresh_starts(self, codes: np.ndarray) -> np.ndarray:
        """Return roughly evenly spaced segment boundaries that no piece spans."""
        symbols = self._symbols.take(codes)
        boundaries = 1 + np.flatnonzero(~self._joins[symbols[:-1], symbols[1:]])
        indices = np.searchsorted(
            boundaries, np.arange(_SEGMENT_CHARS, len(codes), _SEGMENT_CHARS)
        )
        return boundaries[indices[indices < len(boundaries)]]

    def _advance(
        self, state: tuple[Opening, ...], char: str
    ) -> tuple[tuple[Opening, ...], int]:
        """Consume one character and return the next state and the token count delta."""
        # Drop a previous piece that cannot merge with what follows, to keep the state space small.
        candidates = [
            (
                suffix + char,
                prev if suffix or prev[-1:] + char in self._inner_pairs else "",
                rel_count,
            )
            for suffix, prev, rel_count in state
        ]
        for piece, prev, rel_count in candidates:
            if piece in self._ids and self._stay_apart(prev, piece):
                delta = rel_count + 1
                break
        else:
            piece, delta = "", len(char.encode())
        pending = [
            (part, prev, n - delta)
            for part, prev, n in candidates
            if part in self._unfinished
        ]
        return (*pending, ("", piece if self._symbols[ord(char)] else "", 0)), delta

    def _encodes_as_given(self, *pieces: str) -> bool:
        ids = self._encoder.encode(self._barrier + "".join(pieces))
        return ids[self._barrier_tokens :] == [
            self._ids[piece] for piece in pieces if piece
        ]


def resolve_tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    """Return the path of a tokenizer model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prefix_table(text: Column | str, model_path: str) -> Column:
    """Compute the prefix table of a text of any length; null or empty text gives an empty table.

    BOS, EOS and other special tokens are not counted, and their string forms are treated as plain
    text. The model file is read on the driver and broadcast.
    """
    sc = SparkSession.active().sparkContext
    broadcast = sc.broadcast({"model": Path(model_path).read_bytes()})

    def get_counter() -> PrefixCounter:
        # Workers reuse broadcast values across tasks, so the counter's caches persist too.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = PrefixCounter(broadcast.value["model"])
        return broadcast.value["counter"]

    @F.arrow_udf("binary")
    def build_tables(texts: pa.Array) -> pa.Array:
        batch_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_PER_BATCH
        offsets = [*np.unique(batch_ids, return_index=True)[1], len(texts)]
        batches = (texts[start:end].to_pylist() for start, end in pairwise(offsets))
        return pa.array(
            chain.from_iterable(map(get_counter().tables, batches)), pa.binary()
        )

    return build_tables(F.make_valid_utf8(or_empty(text)))


def add_prefix_tables(docs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``prefix_table`` column to store for repeated queries. Requires no shuffle.

    Null and empty texts get an empty table (zero tokens), and long texts are not truncated.
    Duplicate rows get identical tables. An existing ``prefix_table`` column is replaced; other
    columns pass through unchanged, including nulls. Empty input returns no rows.
    """
    return docs.withColumn("prefix_table", prefix_table("text", model_path))


def tokens_in_prefix(table: Column, n_chars: Column) -> Column:
    """Count the tokens in the first ``n_chars`` code points; null and negative lengths give 0."""

    @F.arrow_udf("bigint")
    def count_tokens(tables: pa.Array) -> pa.Array:
        return pa.array(
            (_decode_prefix_counts(deltas)[-1] for deltas in tables), pa.int64()
        )

    return count_tokens(
        F.substring(table, 1, F.greatest(n_chars, F.lit(0)).cast("int"))
    )


def fit_to_budget(table: Column, budget: int) -> Column:
    """Return a struct of the text's ``n_tokens``, ``fitting_chars`` and ``fitting_tokens``.

    The last two describe the longest prefix that encodes to at most ``budget`` tokens.
    """
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    fields = ("n_tokens", "fitting_chars", "fitting_tokens")
    result_type = pa.struct(dict.fromkeys(fields, pa.int64()))

    def find_longest_prefix(counts: np.ndarray) -> tuple[int, int, int]:
        prefix_length = np.flatnonzero(counts <= budget)[-1]
        return counts[-1], prefix_length, counts[prefix_length]

    # When chained directly after ``prefix_table``, both UDFs run in the same Python call.
    @F.arrow_udf(", ".join(f"{name} BIGINT" for name in fields))
    def find_longest_prefixes(tables: pa.Array) -> pa.Array:
        return pa.array(
            (find_longest_prefix(_decode_prefix_counts(t)) for t in tables), result_type
        )

    return find_longest_prefixes(table)


def truncate_to_budget(docs: DataFrame, budget: int) -> DataFrame:
    """Truncate ``text`` and its stored ``prefix_table`` to the longest prefix within the budget."""
    n_chars = fit_to_budget(F.col("prefix_table"), budget)["fitting_chars"].cast("int")
    truncated_cols = {
        name: F.substring(name, 1, n_chars) for name in ("text", "prefix_table")
    }
    return docs.withColumns(truncated_cols)


def _decode_prefix_counts(table: pa.Scalar) -> np.ndarray:
    """Return the token count of every prefix, starting with the empty prefix."""
    return np.frombuffer(b"\0" + (table.as_py() or b""), np.int8).cumsum(dtype=np.int64)
