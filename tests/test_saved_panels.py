"""Saving panels again, stopped runs, absent panels and missing columns; reports beside published ratios."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from finpanel.constants import PUBLISHED_OVERLAP_RATIOS as SHARED
from finpanel.plans import comparison, jobs
from finpanel.sources import store
from finpanel.sources.tables import MissingColumnError, read_input


def test_second_run_replaces_both_panels(spark, small_dir, data_root, tmp_path):
    out = str(tmp_path / "panels")
    jobs.build_and_save_panels(spark, small_dir, out)
    earlier = [t.count() for t in jobs.read_saved_panels(spark, out)]
    firm, industry = jobs.build_and_save_panels(spark, f"{data_root}/odd", out)
    now = jobs.read_saved_panels(spark, out)
    assert [t.count() for t in now] == [firm.count(), industry.count()] != earlier
    assert now[0].exceptAll(firm).isEmpty() and now[1].exceptAll(industry).isEmpty()


def test_stopped_write_stays_unseen(spark, small_dir, tmp_path):
    root = str(tmp_path / "firm_panel")
    panel = jobs.firm_ratio_panel(spark, small_dir)
    store.save_firm_version(spark, root, panel)
    stopped = store.next_version_path(spark, root)
    panel.limit(1).write.parquet(stopped)
    (tmp_path / "firm_panel" / stopped.rsplit("/", 1)[1] / "_SUCCESS").unlink()  # what a stop leaves: files, no marker
    assert store.read_current_firm_panel(spark, root).count() == panel.count()
    store.save_firm_version(spark, root, panel)
    assert store.read_current_firm_panel(spark, root).exceptAll(panel).isEmpty()
    assert len(store.committed_versions(spark, root)) == 2


def test_absent_panel_fails_before_any_work(spark, small_dir, tmp_path):
    out = str(tmp_path)
    with pytest.raises(store.PanelMissingError, match="firm panel"):
        jobs.read_saved_panels(spark, out)
    store.save_firm_version(spark, f"{out}/firm_panel", jobs.firm_ratio_panel(spark, small_dir))
    with pytest.raises(store.PanelMissingError, match="industry panel"):
        jobs.read_saved_panels(spark, out)
    with pytest.raises(ValueError):
        jobs.build_and_save_panels(spark, "/no/such/folder", out, aggregate="mode")


def test_missing_column_is_an_error(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/pension.parquet").drop("prba").write.parquet(str(tmp_path / "pension.parquet"))
    with pytest.raises(MissingColumnError, match="prba"):
        read_input(spark, str(tmp_path), "pension")


@pytest.fixture(scope="module")
def panels(spark, data_root):
    folder = f"{data_root}/odd"
    firm = jobs.firm_ratio_panel(spark, folder).toPandas()
    day = pd.to_datetime(firm.datadate)
    firm["public_date"] = (day + pd.offsets.MonthEnd(0) + pd.offsets.MonthEnd(3)).dt.date
    published = read_input(spark, folder, "published_ratios").toPandas()
    return folder, firm, published


def _rows(df, columns):
    """Comparable rows, in order; missing values are None and doubles are rounded."""
    def plain(v):
        if v is None or v != v:
            return None
        return round(float(v), 9) + 0.0 if isinstance(v, (int, float)) and math.isfinite(v) else v
    return [tuple(plain(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def test_slice_of_one_security(spark, panels):
    folder, firm, _ = panels
    own = firm[(firm.permno == firm.permno.min()) & firm.fyear.between(2020, 2025)].sort_values(["fyear", "datadate"])
    got = jobs.security_slice_ratios(spark, folder).toPandas()
    assert _rows(got, list(got.columns)) == _rows(own, ["permno", "fyear", "datadate", "public_date", *SHARED]) != []


def test_own_and_published_ratios_stacked(spark, panels):
    folder, firm, published = panels
    permno = min(set(firm.permno.dropna()) & set(published.permno))
    own = firm[firm.permno == permno].assign(source="ours")
    theirs = published[(published.permno == permno) & published.public_date.isin(own.public_date)].assign(source="published")
    want = pd.concat([own, theirs]).sort_values(["public_date", "source"], kind="stable")
    got = jobs.published_ratio_comparison(spark, folder).toPandas()
    columns = ["source", "public_date", *SHARED]
    assert list(got.columns) == columns and len(theirs)
    assert [r[:2] for r in _rows(got, columns)] == [r[:2] for r in _rows(want, columns)]
    assert sorted(map(repr, _rows(got, columns))) == sorted(map(repr, _rows(want, columns)))


def test_published_rows_on_panel_dates(spark, panels):
    folder, firm, published = panels
    dates = set(zip(firm.permno, firm.public_date))
    want = published[[k in dates for k in zip(published.permno, published.public_date)]]
    got = jobs.published_on_matching_dates(spark, folder).toPandas()
    assert sorted(map(repr, _rows(got, list(got.columns)))) == sorted(map(repr, _rows(want, list(got.columns)))) != []


def test_differences_from_published(spark, panels):
    folder, firm, published = panels
    both = firm[firm.permno.notna()].merge(published.drop_duplicates(), on=["permno", "public_date"], suffixes=("", "_p"))
    for r in SHARED:
        both[f"d_{r}"] = both[r] - both[f"{r}_p"]
    got = jobs.published_ratio_differences(spark, folder).toPandas()
    assert sorted(map(repr, _rows(got, list(got.columns)))) == sorted(map(repr, _rows(both, list(got.columns)))) != []


def test_shape_of_empty_panels(spark, small_dir):
    firm = jobs.firm_ratio_panel(spark, small_dir)
    industry = jobs.industry_mean_panel(spark, small_dir)
    row = comparison.panel_shape(firm.limit(0), industry.limit(0)).first()
    assert (row.firm_rows, row.firms, row.min_fyear, row.industries) == (0, 0, None, 0)
