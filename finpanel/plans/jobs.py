"""Named jobs over a folder of input tables: each takes (spark, folder) -> DataFrame.

These run the library with the method's default parameters (fiscal years
2020 to 2025, taxonomy file codes49.txt, medians for the saved industry
panel).  Jobs that save panels write them under the session's shared
output folder (`finpanel.output.dir`, else `spark.checkpoint.dir`) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.constants import (
    ALTERNATE_TAXONOMY_FILE,
    DEFAULT_BEG_YR as BEG,
    DEFAULT_END_YR as END,
    DEFAULT_TAXONOMY_FILE,
    INDUSTRY_KEY_COLUMNS,
    RATIO_FAMILIES,
    RATIO_NAMES,
)
from finpanel.functions.arithmetic import ratio_divide
from finpanel.operators import aggregation, linking, matching, peers, premia, ratio_models, ratios, reports, taxonomy
from finpanel.plans import comparison, panel_build
from finpanel.sources import store
from finpanel.sources.tables import read_input, table_path

INPUT_TABLES = ["fundamentals", "security_month", "link_history", "pension", "dividends", "published_ratios"]


# ---------------------------------------------------------------- screens

def standard_statements(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.read_statements(spark, folder, BEG, END)


def common_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.read_prices(spark, folder, BEG, END)


def primary_links(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.read_links(spark, folder)


def pension_assets(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.read_pension(spark, folder)


def usd_dividend_rates(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.read_dividend_rates(spark, folder).orderBy("gvkey", "datadate")


def security_month_values(spark: SparkSession, folder: str) -> DataFrame:
    """Split-adjusted price and market value of every screened common-stock row."""
    screened = panel_build.read_prices(spark, folder, BEG, END)
    return screened.select(
        "permno", "mthcaldt",
        ratio_divide(F.abs("mthprc"), F.col("mthcumfacpr")).alias("adjprc"),
        ((F.col("mthprc") * F.col("shrout")) / F.lit(1000.0)).alias("mcap"),
    )


# ---------------------------------------------------------------- taxonomy

def taxonomy_parse(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_input(spark, folder, "taxonomy_lines")
    return taxonomy.parse_ranges(lines).orderBy("file_name", "range_order")


def sic_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.taxonomy_lookup(spark, folder, DEFAULT_TAXONOMY_FILE).orderBy("sic")


def taxonomy_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    ranges = taxonomy.parse_ranges(read_input(spark, folder, "taxonomy_lines"))
    return reports.taxonomy_overlaps(ranges).orderBy("file_name", "sic")


# ---------------------------------------------------------------- linking and base

def _screened(spark: SparkSession, folder: str) -> panel_build.Screened:
    return panel_build.screened_inputs(spark, folder, BEG, END)


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return panel_build.build_firm_period_base(_screened(spark, folder))


def linked_statements(spark: SparkSession, folder: str) -> DataFrame:
    s = _screened(spark, folder)
    return linking.link_statements(s.statements, s.links).select(
        "gvkey", "datadate", "fyear", "lpermno", "linkdt", "linkenddt"
    )


def firm_period_base(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder).orderBy("gvkey", "datadate")


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return ratios.with_lags(ratios.with_building_blocks(_base(spark, folder)))


def book_equity_components(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder).select("gvkey", "datadate", "se", "bv_raw", "bv").orderBy("gvkey", "datadate")


def market_values(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder).select("gvkey", "datadate", "adjprc", "mcap", "mcap_fye").orderBy(
        "gvkey", "datadate"
    )


def fiscal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder).select(
        "gvkey", "datadate", "fyear", F.col("prev_fyear").cast("int").alias("prev_fyear"),
        F.col("gap").cast("int").alias("gap"),
    ).orderBy("gvkey", "datadate")


def working_capital_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder).select("gvkey", "datadate", "nwc", "prev_nwc", "oper_cf").orderBy(
        "gvkey", "datadate"
    )


def two_period_averages(spark: SparkSession, folder: str) -> DataFrame:
    return _blocks(spark, folder).select(
        "gvkey", "datadate", *[f"avg_{b}" for b in ratios.AVERAGED_BALANCES]
    ).orderBy("gvkey", "datadate")


def _family(spark: SparkSession, folder: str, family: str) -> DataFrame:
    computed = ratios.with_ratios(_blocks(spark, folder), [family])
    return computed.select("gvkey", "datadate", *RATIO_FAMILIES[family]).orderBy("gvkey", "datadate")


def valuation_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _family(spark, folder, "valuation")


def profitability_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _family(spark, folder, "profitability")


def activity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _family(spark, folder, "activity")


def leverage_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _family(spark, folder, "leverage")


def liquidity_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _family(spark, folder, "liquidity")


def firm_industry_assignment(spark: SparkSession, folder: str) -> DataFrame:
    lookup = panel_build.taxonomy_lookup(spark, folder, DEFAULT_TAXONOMY_FILE)
    classified = panel_build.classify(_base(spark, folder), lookup)
    return classified.select("gvkey", "datadate", "sich", "siccd", "ff49", "ff49_abbr", "ff49_desc").orderBy(
        "gvkey", "datadate"
    )


# ---------------------------------------------------------------- panels

def _firm(spark: SparkSession, folder: str, taxonomy_file: str = DEFAULT_TAXONOMY_FILE) -> DataFrame:
    return panel_build.firm_ratio_panel(spark, folder, BEG, END, taxonomy_file)


def _saved_firm(spark: SparkSession, name: str, folder: str,
                taxonomy_file: str = DEFAULT_TAXONOMY_FILE) -> DataFrame:
    """Firm panel written once to a run folder and read back.

    Jobs that scan the firm panel more than once (exact quantiles, model
    fitting) read this copy, so the firm plan runs once and lineage is cut.
    """
    out = store.new_run_dir(spark, name) + "/firm_panel"
    store.write_firm_panel(_firm(spark, folder, taxonomy_file), out)
    return store.read_firm_panel(spark, out)


def _save_firm(spark: SparkSession, name: str, panel: DataFrame) -> DataFrame:
    """The job's saved firm panel, replaced by `panel` and read back."""
    root = store.default_output_dir(spark, name) + "/firm_panel"
    return store.read_firm_panel(spark, store.save_firm_version(spark, root, panel))


def _save_industry(spark: SparkSession, name: str, panel: DataFrame) -> DataFrame:
    """The job's saved industry panel, replaced by `panel` and read back."""
    root = store.default_output_dir(spark, name) + "/industry_panel"
    return store.read_industry_panel(spark, store.save_industry_version(spark, root, panel))


def firm_ratio_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the firm panel, save it partitioned by fyear in place of an earlier one, return the saved rows."""
    return _save_firm(spark, "firm_ratio_panel", _firm(spark, folder)).orderBy("gvkey", "datadate")


def _industry_job(spark: SparkSession, folder: str, name: str, aggregate: str,
                  taxonomy_file: str = DEFAULT_TAXONOMY_FILE) -> DataFrame:
    aggregation.check_aggregate(aggregate)
    panel = aggregation.industry_panel(_saved_firm(spark, name, folder, taxonomy_file), BEG, END, aggregate)
    return _save_industry(spark, name, panel).orderBy("fyear", "ff49")


def industry_median_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _industry_job(spark, folder, "industry_median_panel", "median")


def industry_mean_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _industry_job(spark, folder, "industry_mean_panel", "mean")


def custom_taxonomy_firm_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Firm panel classified by the alternate taxonomy file, saved and read back."""
    lines = read_input(spark, folder, "taxonomy_lines")
    ranges = taxonomy.parse_ranges(lines).where(F.col("file_name") == ALTERNATE_TAXONOMY_FILE)
    panel = panel_build.firm_ratio_panel(spark, folder, BEG, END, ranges=ranges)
    return _save_firm(spark, "custom_taxonomy_firm_panel", panel).orderBy("gvkey", "datadate")


def custom_taxonomy_industry_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Both panels under the alternate taxonomy (mean aggregate); returns the industry panel."""
    lines = read_input(spark, folder, "taxonomy_lines")
    ranges = taxonomy.parse_ranges(lines).where(F.col("file_name") == ALTERNATE_TAXONOMY_FILE)
    name = "custom_taxonomy_industry_panel"
    firm = _save_firm(spark, name, panel_build.firm_ratio_panel(spark, folder, BEG, END, ranges=ranges))
    return _save_industry(spark, name, aggregation.industry_panel(firm, BEG, END, "mean")).orderBy("fyear", "ff49")


def build_and_save_panels(spark: SparkSession, folder: str, out_dir: str, beg_yr: int = BEG,
                          end_yr: int = END, aggregate: str = "median") -> tuple[DataFrame, DataFrame]:
    """The project's entry run: build both panels, save them under out_dir and return the saved rows.

    The firm panel is written first; the industry panel is aggregated from
    the written firm panel, so the firm plan runs once and lineage is cut.
    Panels saved there earlier are replaced for all later readers.
    """
    aggregation.check_aggregate(aggregate)
    out = out_dir.rstrip("/")
    panel = panel_build.firm_ratio_panel(spark, folder, beg_yr, end_yr)
    firm = store.read_firm_panel(spark, store.save_firm_version(spark, f"{out}/firm_panel", panel))
    industry = aggregation.industry_panel(firm, beg_yr, end_yr, aggregate)
    saved = store.save_industry_version(spark, f"{out}/industry_panel", industry)
    return firm, store.read_industry_panel(spark, saved)


def read_saved_panels(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The firm and the industry panel last saved under out_dir; fails before any work if either is absent."""
    out = out_dir.rstrip("/")
    paths = [store.require_current(spark, f"{out}/{name}_panel", f"{name} panel") for name in ("firm", "industry")]
    return store.read_firm_panel(spark, paths[0]), store.read_industry_panel(spark, paths[1])


def panel_build_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = store.default_output_dir(spark, "panel_build_run_summary")
    return comparison.run_summary(*build_and_save_panels(spark, folder, out))


def panel_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save both panels, then report the shape of what was saved."""
    out = store.default_output_dir(spark, "panel_shape_report")
    build_and_save_panels(spark, folder, out)
    return comparison.panel_shape(*read_saved_panels(spark, out))


def ratio_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save both panels, then profile the ratios of the saved industry panel."""
    out = store.default_output_dir(spark, "ratio_profile_report")
    build_and_save_panels(spark, folder, out)
    return aggregation.ratio_profile(read_saved_panels(spark, out)[1])


def saved_panel_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the firm panel, then reload it from a separate session with its declared schema."""
    root = store.default_output_dir(spark, "saved_panel_reload") + "/firm_panel"
    store.save_firm_version(spark, root, _firm(spark, folder))
    return store.read_current_firm_panel(spark.newSession(), root).orderBy("gvkey", "datadate")


# ---------------------------------------------------------------- published ratios

def _published(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "published_ratios")


def security_slice_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.security_slice(_saved_firm(spark, "security_slice_ratios", folder)).orderBy("fyear", "datadate")


def published_ratio_comparison(spark: SparkSession, folder: str) -> DataFrame:
    firm = _saved_firm(spark, "published_ratio_comparison", folder)
    return comparison.compare_with_published(firm, _published(spark, folder))


def published_on_matching_dates(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.published_on_matching_dates(_firm(spark, folder), _published(spark, folder))


def published_ratio_differences(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.published_differences(_firm(spark, folder), _published(spark, folder))


# ---------------------------------------------------------------- reports

def input_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column of the six inputs, read as stored."""
    parts = [reports.null_profile(t, spark.read.parquet(table_path(folder, t))) for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_screen_counts(spark: SparkSession, folder: str) -> DataFrame:
    fundamentals = read_input(spark, folder, "fundamentals",
                              ["fyear", "indfmt", "datafmt", "popsrc", "consol", "curcd", "fic"])
    return reports.statement_screen_counts(fundamentals, BEG, END)


def price_duplicate_months(spark: SparkSession, folder: str) -> DataFrame:
    sm = read_input(spark, folder, "security_month", ["permno", "mthcaldt", "mthprc", "shrout", "mthcumfacpr"])
    return reports.price_duplicate_months(sm).orderBy("permno", "month")


def overlapping_link_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overlapping_links(panel_build.read_links(spark, folder)).orderBy(
        "gvkey", "lpermno_a", "lpermno_b", "overlap_start", "overlap_end"
    )


def statement_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.statement_key_conflicts(panel_build.read_statements(spark, folder, BEG, END)).orderBy(
        "gvkey", "datadate"
    )


def link_dropped_statements(spark: SparkSession, folder: str) -> DataFrame:
    s = _screened(spark, folder)
    return reports.link_dropped_statements(s.statements, s.links).orderBy("gvkey", "datadate")


def unlinked_firm_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unlinked_firm_periods(_base(spark, folder)).orderBy("gvkey", "datadate")


def unpriced_linked_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unpriced_linked_periods(_base(spark, folder)).orderBy("gvkey", "datadate")


def duplicate_firm_period_candidates(spark: SparkSession, folder: str) -> DataFrame:
    s = _screened(spark, folder)
    candidates = linking.firm_period_candidates(s.statements, s.links, s.pension, s.dividend_rates, s.prices)
    return reports.duplicate_firm_period_candidates(candidates).orderBy("gvkey", "datadate")


def link_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _screened(spark, folder)
    return reports.link_coverage(s.statements, panel_build.build_firm_period_base(s))


def same_year_double_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_year_double_reports(_base(spark, folder)).orderBy("gvkey", "fyear")


def unmatched_sic_codes(spark: SparkSession, folder: str) -> DataFrame:
    lookup = panel_build.taxonomy_lookup(spark, folder, DEFAULT_TAXONOMY_FILE)
    base = _base(spark, folder)
    coded = base.withColumn(
        "_code",
        F.coalesce(taxonomy.zero_code_to_null("sich"), taxonomy.zero_code_to_null("siccd")).cast("int"),
    )
    return reports.unmatched_codes(coded, lookup).orderBy("sic")


def nonfinite_ratio_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nonfinite_counts(_firm(spark, folder))


def _industry_rows(spark: SparkSession, folder: str) -> DataFrame:
    return aggregation.industry_rows(_firm(spark, folder), BEG, END)


def industry_year_firm_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.industry_year_counts(_industry_rows(spark, folder)).orderBy("fyear", "ff49")


def industry_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregation.industry_rows(_saved_firm(spark, "industry_ratio_quantiles", folder), BEG, END)
    return aggregation.group_quantiles(rows, INDUSTRY_KEY_COLUMNS).orderBy(
        "fyear", "ff49", "ratio"
    )


def industry_panel_long(spark: SparkSession, folder: str) -> DataFrame:
    ind = aggregation.industry_panel(_saved_firm(spark, "industry_panel_long", folder), BEG, END, "median")
    return aggregation.to_long(ind, INDUSTRY_KEY_COLUMNS)


def firm_panel_long(spark: SparkSession, folder: str) -> DataFrame:
    firm = _firm(spark, folder).select("gvkey", "datadate", "fyear", "ff49", *RATIO_NAMES)
    return aggregation.to_long(firm, ["gvkey", "datadate", "fyear", "ff49"])


def industry_panel_by_size_class(spark: SparkSession, folder: str) -> DataFrame:
    """Industry-year medians within market-value terciles of each fiscal year."""
    firm = _saved_firm(spark, "industry_panel_by_size_class", folder)
    return aggregation.size_class_panel(firm, BEG, END)


def ratio_winsorized_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Industry-year means after clipping each ratio at its 1st and 99th percentile per year."""
    firm = _saved_firm(spark, "ratio_winsorized_panel", folder)
    return aggregation.winsorized_mean_panel(firm, BEG, END)


def industry_adjusted_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-year ratios minus their industry-year medians, for the classified rows of 2020-2025."""
    firm = _saved_firm(spark, "industry_adjusted_ratios", folder)
    medians = aggregation.industry_panel(firm, BEG, END, "median")
    return aggregation.industry_adjusted(firm, medians, BEG, END).orderBy("gvkey", "datadate")


# ---------------------------------------------------------------- approximate aggregates

def approx_industry_median_panel(spark: SparkSession, folder: str) -> DataFrame:
    return aggregation.approx_industry_panel(_firm(spark, folder), BEG, END)


def approx_ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    ind = aggregation.industry_panel(_saved_firm(spark, "approx_ratio_profile", folder), BEG, END, "median")
    return aggregation.ratio_profile(ind, accuracy=10_000)


def approx_distinct_firms_by_industry_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_firms(_industry_rows(spark, folder)).orderBy("fyear", "ff49")



# ---------------------------------------------------------------- models over the ratios

def ratio_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Peer group of every company from its median ratio profile (k-means until the centres settle)."""
    return ratio_models.peer_groups(_saved_firm(spark, "ratio_peer_groups", folder)).orderBy("peer_group", "gvkey")


def industry_from_ratios_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Industry predicted from ratios for firm-years without an industry code."""
    firm = _saved_firm(spark, "industry_from_ratios_classifier", folder)
    return ratio_models.predict_industries(firm).orderBy("gvkey", "datadate")


def profitability_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return on assets forecast for the year after 2024, learned from earlier years only."""
    firm = _saved_firm(spark, "profitability_forecast", folder)
    return ratio_models.forecast_next_year(firm, 2024).orderBy("gvkey", "datadate")


# ---------------------------------------------------------------- matched companies

def matched_control_firms(spark: SparkSession, folder: str) -> DataFrame:
    """A control company of similar size and closest book-to-market for every company-year."""
    firm = _firm(spark, folder)
    return matching.control_firms(firm, BEG, END).orderBy("gvkey", "datadate")


# ---------------------------------------------------------------- ratios over the years

def missing_ratio_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratio of every company-year beside an estimate from other rows."""
    return peers.ratio_estimates(_saved_firm(spark, "missing_ratio_estimates", folder))


def ratio_fade_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How ratios of companies grouped by them develop in later years."""
    firm = _saved_firm(spark, "ratio_fade_profile", folder)
    return premia.ratio_fade(firm, RATIO_NAMES).orderBy("ratio", "start_group", "years_ahead")
