"""The four code tables and how incident codes are decoded with them.

A code table maps a code to a label, for offences, locations, biases and
offender groups. Incident codes match a table's codes as exact strings: ``01``
does not match ``1`` and ``13b`` does not match ``13B``. Labels are trimmed of
outer spaces when decoded; an unmatched or null code decodes to null.

Code tables are small and fixed in size, so decoding ships them to every task
(a broadcast hash join) and the incident rows are never shuffled for it. The
size that makes this safe is checked when the tables are loaded, together with
the uniqueness of their codes, which keeps decoding from multiplying rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentscope.functions.columns import clean_label
from incidentscope.sources.tables import read_table, table_path

# lookup name -> (table, code column, label column, incident column holding the code)
CODE_TABLES = {
    "offence": ("offence_codes", "offence_code", "offence_label", "offence_code"),
    "location": ("location_codes", "location_code", "location_label", "location_code"),
    "bias": ("bias_codes", "bias_code", "bias_label", "bias_code"),
    "offender": ("offender_codes", "offender_code", "offender_label", "offender_race_code"),
}
LOOKUP_NAMES = tuple(CODE_TABLES)

# Largest code table that is shipped whole to every task.
MAX_BROADCAST_CODES = 100_000


class CodeTableError(ValueError):
    """A code table is unusable: a code occurs twice or the table is too large."""


@dataclass(frozen=True)
class CodeTables:
    """Code tables by lookup name, each with columns ``code``, ``raw_label``, ``label``."""

    frames: dict
    broadcast_safe: bool = True

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            raise KeyError(f"code table {name!r} was not loaded")
        return self.frames[name]


def normalise_code_table(df: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """``code``, ``raw_label`` as stored and ``label`` with outer spaces removed."""
    return df.select(F.col(code_col).alias("code"),
                     F.col(label_col).alias("raw_label"),
                     clean_label(F.col(label_col)).alias("label"))


def check_code_tables(tables: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_CODES) -> dict:
    """Row and distinct-code counts per table, in one small job.

    Raises when a code occurs twice in one table. Returns ``{name: rows}``.
    """
    if not tables:
        return {}
    tagged = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("lookup"), "code")
        tagged = part if tagged is None else tagged.unionByName(part)
    stats = {r["lookup"]: r for r in tagged.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("code").alias("codes"),
        F.count("code").alias("non_null")).collect()}
    for name in tables:
        r = stats.get(name)
        rows = r["rows"] if r else 0
        if r and (r["codes"] != r["non_null"] or r["non_null"] != rows):
            raise CodeTableError(f"code table {name!r} has a repeated or missing code")
    return {name: (stats[name]["rows"] if name in stats else 0) for name in tables}


# Verdicts of earlier checks in this process, keyed by session and by the
# exact files checked (path, length, modification time).
_CHECKED: dict = {}


def _files_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Length and modification time of every file of a table, from file-system metadata."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def load_code_tables(spark: SparkSession, folder: str, names: tuple = LOOKUP_NAMES,
                     check: bool = True) -> CodeTables:
    """Read the named code tables of a folder (all four by default).

    With ``check`` (the default) one small job verifies that every code is
    unique within its table and that each table is small enough to broadcast.
    The verdict is remembered for the session as long as the tables' files are
    unchanged, so a program running many reports checks them once.
    """
    frames = {}
    for name in names:
        table, code, label, _ = CODE_TABLES[name]
        raw = read_table(spark, folder, table, schema=f"{code} string, {label} string")
        frames[name] = normalise_code_table(raw, code, label)
    safe = False
    if check and frames:
        key = (spark.sparkContext.applicationId,
               tuple((name, _files_fingerprint(spark, table_path(folder, CODE_TABLES[name][0])))
                     for name in names))
        if key not in _CHECKED:
            sizes = check_code_tables(frames)
            _CHECKED[key] = all(n <= MAX_BROADCAST_CODES for n in sizes.values())
        safe = _CHECKED[key]
    return CodeTables(frames=frames, broadcast_safe=safe)


def code_tables_from_frames(offence: DataFrame, location: DataFrame, bias: DataFrame,
                            offender: DataFrame, check: bool = True) -> CodeTables:
    """Code tables from DataFrames already shaped as ``(code, label)`` pairs in that order."""
    frames = {}
    for name, df in (("offence", offence), ("location", location), ("bias", bias),
                     ("offender", offender)):
        code, label = df.columns[:2]
        frames[name] = normalise_code_table(df, code, label)
    safe = False
    if check:
        sizes = check_code_tables(frames)
        safe = all(n <= MAX_BROADCAST_CODES for n in sizes.values())
    return CodeTables(frames=frames, broadcast_safe=safe)


def decode_lookup(df: DataFrame, lookup: DataFrame, key: str, out: str,
                  broadcast: bool = True) -> DataFrame:
    """Add column ``out``: the trimmed label of the code in column ``key``.

    A left join keeps every row; an unknown or null code gives a null label.
    ``lookup`` has columns ``code`` and ``label`` with unique codes.
    """
    side = lookup.select(F.col("code").alias("__code"), F.col("label").alias(out))
    if broadcast:
        side = F.broadcast(side)
    return df.join(side, df[key] == side["__code"], "left").drop("__code")
