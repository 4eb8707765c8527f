"""Test reading, validating and correcting raw data. The malformed values are synthetic."""

import math
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from encore.errors import MalformedFeedError, MissingInputError, SchemaError
from encore.operators.feed import parse_feed
from encore.operators.validation import deduplicate_with_counts, rejected_rows
from encore.plans.features import FeaturePlan
from encore.plans.ingest import (
    LoadedExtracts,
    load_extracts,
    load_feed,
    merge_feed,
    init_purchase_store,
    validate_extracts,
)
from encore.plans.refresh import read_watermarks, refresh_weekly_activity
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.schemas import SCHEMAS
from encore.sources.scratch import materialize
from encore.sources.tables import TenantTable
from tests.compare import (
    assert_same_table,
    physical_plan,
    collect_sorted,
    total_shuffle_bytes,
)
from tests.venues import (
    TENANT,
    parse_datetime,
    records,
    create_input_table,
    write_extracts,
)


def make_feed(spark, *rows):
    feed_table = create_input_table(
        "purchase_feed", records("feed_id ticket_id price transaction_datetime", *rows)
    )
    return spark.createDataFrame(feed_table, SCHEMAS["purchase_feed"])


def test_errors_name_missing_table_and_invalid_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="donor"):
        Extracts(spark, str(tmp_path))["donor"]
    donor_table = create_input_table("donor", [{}]).drop_columns(
        ["payment_amount", "received_date"]
    )
    pq.write_table(
        donor_table.append_column("received_date", pa.array(["today"])),
        tmp_path / "donor.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="received_date is string, expected timestamp_ntz.*payment_amount is missing",
    ):
        Extracts(spark, str(tmp_path))["donor"]


def test_extracts_read_nan_as_null_and_filter_by_tenant(spark, tmp_path):
    donations = records(
        "org_mnemonic payment_amount", ("A", math.nan), ("B", 1.0), ("C", 2.0)
    )
    extracts = Extracts(spark, write_extracts(tmp_path, donor=donations))
    filtered_extracts = (
        extracts.limited_to(["A", "B"]).limited_to(None).limited_to(["A", "C"])
    )
    assert collect_sorted(
        filtered_extracts["donor"], "org_mnemonic", "payment_amount"
    ) == [("A", None)]
    assert extracts["donor"].count() == 3


def test_category_csv_allows_extra_and_reordered_columns(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        'updated_event_category,note,NEW event_id\r\n" Gala, ""é""",x,7.0\r\n,,\r\n'.encode(
            "utf-8-sig"
        )
    )
    categories_df = Extracts(spark, str(tmp_path), str(csv_path))["event_categories"]
    assert collect_sorted(categories_df) == [(None, None), (7, ' Gala, "é"')]


def test_category_csv_fails_on_missing_id_column_or_non_numeric_id(spark, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text("event_id,updated_event_category\n1,Broadway\n")
    with pytest.raises(SchemaError, match="NEW event_id is missing"):
        Extracts(spark, str(tmp_path), str(csv_path))["event_categories"]
    csv_path.write_text("NEW event_id,updated_event_category\nsoon,Broadway\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Extracts(spark, str(tmp_path), str(csv_path))["event_categories"].collect()


def test_load_extracts_is_idempotent(spark, odd_dir, workspace):
    first_result = collect_sorted(load_extracts(Extracts(spark, odd_dir), workspace))
    assert (
        collect_sorted(
            load_extracts(Extracts(spark, odd_dir).limited_to(["OPAL"]), workspace)
        )
        == first_result
    )
    assert Path(f"{workspace.root}/extracts/admissions/org_mnemonic=OPAL").is_dir()


def test_loaded_extracts_produce_same_features_with_tenant_partition_pruning(
    spark, odd_dir, workspace
):
    load_extracts(Extracts(spark, odd_dir), workspace)
    sources = LoadedExtracts(workspace, odd_dir), Extracts(spark, odd_dir)
    loaded_plan, raw_plan = (
        FeaturePlan(extracts, Settings(tenants=("007",))) for extracts in sources
    )
    assert_same_table(loaded_plan.feature_sets(), raw_plan.feature_sets())
    assert_same_table(loaded_plan.scans, raw_plan.scans)
    assert re.search(
        r"PartitionFilters: \[[^]]*007", physical_plan(loaded_plan.extracts["donor"])
    )


def test_validation_keeps_earliest_record_and_quarantines_duplicate_and_invalid_rows(
    spark, tmp_path, workspace
):
    received_date = parse_datetime("2024-05-01")
    early_load = parse_datetime("2024-05-02")
    late_load = parse_datetime("2024-06-01")
    donations = records(
        "external_link_id received_date payment_amount loaded_at",
        *[
            ("A", received_date, math.nan, late_load),
            ("A", received_date, None, early_load),
            ("A", received_date, None, early_load),
        ],
        *[
            (None, None, 1.0, late_load),
            (None, None, 1.0, late_load),
            ("", None, 1.0, late_load),
        ],
    )
    validate_extracts(
        Extracts(spark, write_extracts(tmp_path, donor=donations)), workspace
    )
    assert collect_sorted(
        workspace.validated("donor").read(), "external_link_id", "loaded_at"
    ) == [("A", early_load)]
    assert collect_sorted(
        workspace.quarantine("donor").read(), "table_name", "verdict", "loaded_at"
    ) == [
        ("donor", "no_customer", late_load),
        ("donor", "no_customer", late_load),
        ("donor", "no_time", late_load),
        ("donor", "repeated", early_load),
        ("donor", "repeated", late_load),
    ]


def test_rejected_rows_finds_duplicates_without_reshuffling_the_table(spark):
    id_expr = "if(id < 5, id div 3, id)"
    df = spark.range(50_000).selectExpr(
        f"{id_expr} AS external_link_id", "1 AS received_date", "id AS loaded_at"
    )
    deduplicated_df = materialize(deduplicate_with_counts(df, "donor"), "deliveries")
    bytes_before = total_shuffle_bytes(spark)
    assert collect_sorted(
        rejected_rows(df, deduplicated_df, "donor"), "external_link_id", "loaded_at"
    ) == [(0, 1), (0, 2), (1, 4)]
    assert total_shuffle_bytes(spark) - bytes_before < 10_000


def test_rejected_feed_rows_are_quarantined_once_with_raw_values(spark, workspace):
    feed_df = make_feed(
        spark, (1, "t", " 5 ", ""), (2, "t", " TBD", None), (3, "", "1", "soon")
    )
    with pytest.raises(MalformedFeedError, match="row 3.*'soon'"):
        load_feed(feed_df, workspace, strict=True)
    assert not workspace.root.exists()

    load_feed(feed_df.filter("feed_id < 3"), workspace, strict=True)
    load_feed(feed_df, workspace)
    quarantined_df = workspace.quarantine("purchase_feed").read()
    assert collect_sorted(
        quarantined_df, "feed_id", "price", "transaction_datetime", "verdict"
    ) == [
        (2, " TBD", None, "bad_price"),
        (3, "1", "soon", "no_ticket"),
    ]


def test_merge_feed_handles_replayed_and_out_of_order_batches(
    spark, tmp_path, workspace
):
    purchases = records(
        "ticket_id price", ("t", 10.0), ("t", -10.0), ("u", 4.0), (None, 1.0)
    )
    extracts = Extracts(spark, write_extracts(tmp_path, ticket_purchaser=purchases))
    init_purchase_store(workspace, extracts["ticket_purchaser"])
    newer_df = make_feed(spark, (5, "t", "12", None), (6, "t", "TBD", None))
    older_df = make_feed(spark, (4, "t", "11", None))
    for batch_df in (newer_df, newer_df, older_df):
        merged_df = merge_feed(parse_feed(batch_df), workspace)
        assert collect_sorted(merged_df, "ticket_id", "price", "feed_id") == [
            (None, 1, None),
            ("t", 12, 5),
            ("u", 4, None),
        ]


def test_refresh_rewrites_only_weeks_with_late_arriving_rows(
    spark, tmp_path, workspace
):
    first_load = parse_datetime("2024-06-01")
    second_load = parse_datetime("2025-02-01")
    messages = records(
        "external_link_id communication_id datetime loaded_at",
        ("A", "m1", parse_datetime("2024-05-06"), first_load),
        ("B", "m1", parse_datetime("2024-05-06"), first_load),
        ("A", "m1", parse_datetime("2024-05-07"), second_load),
        ("A", "m2", parse_datetime("2024-05-08"), second_load),
    )
    extracts = Extracts(spark, write_extracts(tmp_path, mobile_comms=messages))
    table = workspace.weekly_activity
    assert refresh_weekly_activity(extracts, workspace, loaded_before=first_load) == 0
    assert refresh_weekly_activity(extracts, workspace, loaded_before=second_load) == 2
    assert read_watermarks(workspace) == {("mobile_comms", TENANT): first_load}

    assert refresh_weekly_activity(extracts, workspace) == 1
    versions = table.folder.names()
    assert TenantTable(table.folder.versions()[0]).read().count() == 1
    assert refresh_weekly_activity(extracts, workspace) == 0
    assert (table.folder.names(), read_watermarks(workspace)) == (
        versions,
        {("mobile_comms", TENANT): second_load},
    )
    counts = collect_sorted(
        table.read(), "org_mnemonic", "external_link_id", "count_of_mobile_comms"
    )
    assert counts == [(TENANT, "A", 2), (TENANT, "B", 1)]


def test_refresh_does_not_skip_lagging_tenants_or_sources(spark, tmp_path, workspace):
    monday = parse_datetime("2024-01-01")
    early_load = parse_datetime("2024-01-02")
    late_load = parse_datetime("2024-01-09")
    columns = "org_mnemonic external_link_id received_date payment_amount loaded_at"
    donations = records(
        columns, ("A", "x", monday, 1.0, late_load), ("B", "x", monday, 2.0, early_load)
    )
    touchpoints = records(
        "org_mnemonic external_link_id create_datetime note_id loaded_at",
        ("A", "x", monday, "n", early_load),
    )
    donor_extracts = Extracts(
        spark, write_extracts(tmp_path / "first", donor=donations)
    )
    all_extracts = Extracts(
        spark,
        write_extracts(tmp_path / "second", donor=donations, touchpoints=touchpoints),
    )

    loads = donor_extracts.limited_to(["A"]), donor_extracts, all_extracts, all_extracts
    assert [refresh_weekly_activity(extracts, workspace) for extracts in loads] == [
        1,
        1,
        1,
        0,
    ]
    weekly_df = workspace.weekly_activity.read()
    assert collect_sorted(
        weekly_df, "org_mnemonic", "payment_amount", "num_touchpoints"
    ) == [("A", 1, 1), ("B", 2, 0)]
