"""Helpers for building small test corpora. All texts are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from viewtally.llm.tables import SCHEMAS

_ARROW_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key size count node root group hash words item content payload page odd.name".split(),
    *"kept digest signature suspects".split(),
    *"_row _KEY _size _group _order _bucket _offset _plan _piece _shares _salt _suspects".split(),
)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples with the named schema; omitted trailing columns are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark, rows, table_name="documents"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_corpus(directory, **rows_by_table):
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, rows_by_table.get(table_name, ()))
        pq.write_table(table, directory / f"{table_name}.parquet", row_group_size=50)
    return str(directory)


def read_rows(directory, table_name, *columns):
    table = pq.read_table(f"{directory}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(df):
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_words(seed, num_words, alphabet=ascii_lowercase):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(seed, num_words, alphabet=ascii_lowercase):
    return " ".join(random_words(seed, num_words, alphabet))


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for position, word in zip(positions, random_words(f"edit {seed}", num_edits)):
        words[position] = word
    return " ".join(words)
