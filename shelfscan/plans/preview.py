"""What a changed scan config would do to the store statuses, before it is activated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.operators.relational import materialize_small
from shelfscan.plans.config import SCAN_CONFIG_SETTING, checked_cutoffs, status_scope
from shelfscan.plans.status import StatusRun
from shelfscan.sources.tables import Tables

STATUS_ROW = ["store_id", "company_id", "category_id", "status"]


def config_change_preview(tables: Tables, document: str, run_date) -> DataFrame:
    """The statuses at ``run_date`` that only the current config gives (``removed``)
    or only the proposed ``document`` (``added``); a changed status is one of each.

    Fails at once if the document is not well-formed or holds a cutoff that
    cannot be read, also of a category that is not known. Nothing is written.
    """
    proposed = tables.spark.createDataFrame([("proposed", SCAN_CONFIG_SETTING, document, True)],
                                            "setting_id string, name string, xml string, active boolean")
    materialize_small(checked_cutoffs(proposed))

    def statuses(settings: DataFrame, is_new: bool) -> DataFrame:
        scope = materialize_small(status_scope(settings, tables.company_object))
        run = StatusRun(tables, scope, run_date, user="", run_id="preview")
        return run.status().select(*STATUS_ROW, F.lit(is_new).alias("is_new"))

    both = statuses(tables.system_setting, False).unionByName(statuses(proposed, True))
    sides = both.groupBy(*STATUS_ROW).agg(F.bool_or("is_new").alias("after"), F.bool_and("is_new").alias("only_after"))
    return sides.where("only_after or not after").select(
        *STATUS_ROW, F.when(F.col("after"), "added").otherwise("removed").alias("change"))
