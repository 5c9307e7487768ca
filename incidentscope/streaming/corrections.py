"""Counts that take back what an outdated version of a report had added.

The state store remembers of each report the time of its latest version, the group that it counts in, and whether it
counts. Thousands of reports with neighbouring ids share an entry and are handled together, as calling Python for a few of them
takes longer than their work. A newer version moves the report from its old group to the new one; repeats and older versions change nothing. So the order of arrival doesn't matter, and no report is ever too late to be corrected.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from incidentscope.operators.enrich import enrich_incidents
from incidentscope.operators.lookups import CodeTables

COUNT_CHANGES = "yr int, month string, bias string, reports long, n long"
_GROUP = "yr int, month string, bias string, counts boolean"
# Reports with neighbouring ids that share an entry of the state store.
TOGETHER = 16_384


def _move_reports(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new rows of neighbouring reports change: one more in a report's new group, one less in its old one."""
    known = pd.DataFrame({"report": [], "version": [], "place": []})
    if state.exists:
        reports, versions, places, names = state.get
        known = pd.DataFrame({"report": np.frombuffer(reports, "int32"), "version": np.frombuffer(versions, "int64"),
                              "place": np.array(json.loads(names), object)[np.frombuffer(places, "int32")]})
    rows = pd.concat([*([known] if len(known) else []), *(f[[*known.columns]] for f in frames)], ignore_index=True)
    # Of equal versions the first stays, which is the known one.
    latest = rows.iloc[np.argsort(-rows["version"].to_numpy(), kind="stable")].drop_duplicates("report")
    moved = latest[latest.index >= len(known)]
    if moved.empty:
        return
    places, names = pd.factorize(latest["place"])
    state.update((latest["report"].to_numpy("int32").tobytes(), latest["version"].to_numpy("int64").tobytes(),
                  places.astype("int32").tobytes(), json.dumps(list(names))))
    left = known[known["report"].isin(moved["report"])]
    changes = moved["place"].value_counts().sub(left["place"].value_counts(), fill_value=0).astype("int64")
    yield pd.DataFrame({"place": changes.index.astype(object), "reports": changes.to_numpy()})


def bias_count_changes(stream: DataFrame, codes: CodeTables) -> DataFrame:
    """Changes to the number of ``reports`` and of counted offences ``n`` per year, month and bias, as submissions arrive."""
    rows = enrich_incidents(stream, codes, ["bias"]).select(
        F.expr(f"report_id div {TOGETHER}").alias("neighbours"),
        F.coalesce(F.col("report_id") % TOGETHER, F.lit(0)).cast("int").alias("report"),
        F.coalesce(F.unix_micros("submitted_at"), F.lit(-2**62)).alias("version"),
        F.to_json(F.struct("yr", "month", "bias", F.col("offence_code").isNotNull().alias("counts"))).alias("place"))
    changes = rows.groupBy("neighbours").applyInPandasWithState(
        _move_reports, "place string, reports long", "reports binary, versions binary, places binary, names string", "update",
        GroupStateTimeout.NoTimeout)
    return changes.withColumn("place", F.from_json("place", _GROUP)).select(
        "place.yr", "place.month", "place.bias", "reports", F.when(F.col("place.counts"), F.col("reports")).otherwise(0).alias("n"))
