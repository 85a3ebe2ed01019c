"""The derived tables as one lazy plan, and a full rebuild that stores them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_attribution.config import AttributionConfig
from journey_attribution.operators import attribution, channels, events, paths
from journey_attribution.sources.store import TableStore, new_run_id


@dataclass
class Tables:
    """Lazily built derived tables of one run.

    Every attribute is a DataFrame that has not run yet; reading several of
    them in one action lets Spark reuse identical exchanges.
    """

    sessions: DataFrame
    conversions: DataFrame
    cfg: AttributionConfig

    def conversion_paths(self) -> DataFrame:
        return paths.conversion_paths(self.conversions, self.sessions, self.cfg)

    def non_conversion_paths(self) -> DataFrame:
        return paths.non_conversion_paths(self.conversions, self.sessions, self.cfg)

    def conversion_totals(self) -> DataFrame:
        return paths.conversion_totals(self.conversions, self.sessions, self.cfg)

    def non_conversion_totals(self) -> DataFrame:
        return paths.non_conversion_totals(self.conversions, self.sessions, self.cfg)

    def paths_to_conversion(self) -> DataFrame:
        return paths.render_paths(self.conversion_paths(), self.cfg, paths.CONVERSION_KEY)

    def paths_to_non_conversion(self) -> DataFrame:
        return paths.render_paths(self.non_conversion_paths(), self.cfg, ["customerId"])

    def transformed_paths(self) -> tuple[DataFrame, DataFrame]:
        """``transformedPath`` of every converting and every non-converting path, with their keys."""
        if tuple(name for name, _ in self.cfg.path_transforms) == ("exposure",):
            # The days' lists are collapsed before they are put together.
            return (paths.collapsed_conversion_paths(self.conversions, self.sessions, self.cfg),
                    paths.collapsed_non_conversion_paths(self.conversions, self.sessions, self.cfg))
        return self.paths_to_conversion(), self.paths_to_non_conversion()

    def path_summary(self) -> DataFrame:
        return paths.path_summary(*self.transformed_paths())

    def channel_counts(self) -> DataFrame:
        return channels.channel_counts(self.sessions)

    def channel_spend(self) -> DataFrame:
        return channels.channel_spend(self.sessions.select("channel"), self.cfg)

    def fractions(self, summary: DataFrame | None = None) -> DataFrame:
        summary = self.path_summary() if summary is None else summary
        names = [name for name, _ in self.cfg.path_transforms]
        return attribution.leave_one_out_fractions(
            summary, collapse_runs=bool(names) and names[-1] == "exposure",
            strip_counts=bool(names) and names[-1] == "frequency")

    def channel_report(self, summary: DataFrame | None = None) -> DataFrame:
        summary = self.path_summary() if summary is None else summary
        return attribution.channel_report(summary, self.fractions(summary))


def build_tables(events_df: DataFrame, cfg: AttributionConfig, user_mapping: DataFrame | None = None,
                 **hooks) -> Tables:
    """Touches and conversions of a run; every other table derives from them.

    ``hooks`` may carry ``rules``/``fallback`` for the channel classifier and
    ``predicate``/``value`` for conversions.
    """
    rule_hooks = {k: hooks[k] for k in ("rules", "fallback") if k in hooks}
    conv_hooks = {k: hooks[k] for k in ("predicate", "value") if k in hooks}
    sessions = events.sessions_by_customer_id(events_df, cfg, user_mapping, **rule_hooks)
    conversions = events.conversions_by_customer_id(events_df, cfg, user_mapping, **conv_hooks)
    return Tables(sessions, conversions, cfg)


def full_rebuild(spark: SparkSession, events_df: DataFrame, cfg: AttributionConfig, store: TableStore,
                 planned_spend: DataFrame | None = None, channel_spend: DataFrame | None = None,
                 user_mapping: DataFrame | None = None, **hooks) -> dict[str, str]:
    """Rebuild the seven derived tables and the ROAS report; returns the path of each.

    ``channel_spend`` takes the place of the placeholder spend. The report uses
    ``planned_spend``, or else the stored channel_spend. ``hooks`` are those of
    ``build_tables`` and hold for every table.

    Touches and conversions are written first and read back, so the tables
    built from them start from stored files rather than from the raw events,
    and a lost executor never recomputes the scan. Every step reads the
    version that this run wrote, even while another run writes. Each table is
    a new version in ``store`` that becomes visible only once complete, so
    a rerun after a stop ends with the same tables and readers never see
    a mix of two runs.
    """
    run_id, written = new_run_id(), {}

    def write(name: str, table: DataFrame) -> DataFrame:
        written[name] = store.write(name, table, run_id)
        return spark.read.parquet(written[name])

    first = build_tables(events_df, cfg, user_mapping, **hooks)
    tables = Tables(write("sessions_by_customer_id", first.sessions),
                    write("conversions_by_customer_id", first.conversions), cfg)
    summary = write("path_summary", paths.path_summary(
        write("paths_to_conversion", tables.paths_to_conversion()),
        write("paths_to_non_conversion", tables.paths_to_non_conversion())))
    counts = write("channel_counts", tables.channel_counts())
    spend = write("channel_spend", channels.channel_spend(counts, cfg) if channel_spend is None else channel_spend)
    write("roas_report", attribution.roas_report(
        tables.channel_report(summary), spend if planned_spend is None else planned_spend))
    return written


def row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table_name, rows) of stored tables, empty ones included."""
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in written.items()])
