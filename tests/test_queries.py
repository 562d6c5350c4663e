"""Compare each built-in query with its SQL equivalent, run by DuckDB on the same tables.

Each query runs once on the sample tables and once on edge-case tables with the distributed plans
intended for large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import FORCE_DISTRIBUTED_CONF, assert_matches_sql
from tidemark.queries import (
    backlogs,
    chunks,
    merges,
    monitoring,
    offsets,
    outputs,
    records,
    runs,
    schedules,
    transforms,
)

SQL_EQUIVALENTS = [
    (runs.resume_from_saved_offset, runs.FIRST_THREE_CHUNKS_SQL),
    (runs.drain_until_empty, runs.DRAIN_LAUNCHES_SQL),
    (runs.retry_after_failure, runs.PEOPLE_IN_FOUR_CHUNKS_SQL),
    (runs.rewind_and_replay, runs.REPLAYED_CHUNKS_SQL),
    (runs.backlog_drain_at_once, runs.BACKLOG_CHUNK_BOUNDS_SQL),
    (runs.competing_launches, runs.CONCURRENT_LAUNCHES_SQL),
    (runs.id_cursor_runs, runs.VECTORS_IN_THREE_CHUNKS_SQL),
    (runs.separate_offset_store_runs, runs.PEOPLE_WITH_POSITIONS_SQL),
    (schedules.scheduled_runs_growing_source, schedules.ROW_DELIVERY_STATUS_SQL),
    (schedules.lookback_runs, schedules.FIRST_READS_SQL),
    (schedules.settle_delay_runs, schedules.SETTLED_LAUNCHES_SQL),
    (records.csv_bind_and_quarantine, records.LINES_PARSED_BY_POSITION_SQL),
    (records.csv_header_check, records.HEADER_VALIDATION_SQL),
    (records.csv_bind_by_header, records.LINES_PARSED_BY_HEADER_SQL),
    (records.csv_sink_round_trip, records.ALL_PEOPLE_SQL),
    (records.cursor_validation, records.CURSOR_VALIDATION_SQL),
    (chunks.next_chunk, chunks.OLDEST_EVENTS_SQL),
    (chunks.tie_rule_comparison, chunks.TIE_RULES_SQL),
    (chunks.global_row_number, chunks.ROW_NUMBERS_SQL),
    (chunks.strict_drain, chunks.STRICT_DRAIN_OUTCOMES_SQL),
    (backlogs.pending_rows_per_job, backlogs.PENDING_ROWS_SQL),
    (backlogs.backlog_per_job, backlogs.BACKLOG_SIZES_SQL),
    (backlogs.approx_pending_people, backlogs.EXACT_PENDING_PEOPLE_SQL),
    (backlogs.next_chunk_per_job, backlogs.NEXT_CHUNKS_SQL),
    (backlogs.catch_up_plan, backlogs.CATCH_UP_CHUNKS_SQL),
    (backlogs.launch_all_jobs, backlogs.FLEET_LAUNCH_SQL),
    (backlogs.catch_up_all_jobs, backlogs.CATCH_UP_COMMITS_SQL),
    (backlogs.job_settings_check, backlogs.SETTINGS_PROBLEMS_SQL),
    (offsets.offset_lookup, offsets.CURRENT_OFFSETS_SQL),
    (offsets.ledger_audit, offsets.COMMIT_FLAGS_SQL),
    (offsets.rewind_jobs_to_time, offsets.REWOUND_OFFSETS_SQL),
    (offsets.start_new_jobs_at_latest, offsets.STARTING_OFFSETS_SQL),
    (offsets.future_offset_repair, offsets.REPAIRED_OFFSETS_SQL),
    (offsets.recover_offsets_from_folders, offsets.RECOVERED_OFFSETS_SQL),
    (offsets.ledger_compaction, offsets.COMPACTED_LEDGER_SQL),
    (offsets.source_retention, offsets.RETAINED_ROWS_SQL),
    (offsets.move_fleet_to_offset_store, offsets.COMMITS_BY_PHASE_SQL),
    (transforms.row_transform_runs, transforms.FULL_NAMES_SQL),
    (transforms.filtering_transform_runs, transforms.FILTERED_CHUNKS_SQL),
    (transforms.fleet_transform_runs, transforms.DATED_CHUNKS_SQL),
    (transforms.incremental_enrich, transforms.ENRICHED_ORDERS_SQL),
    (transforms.two_source_runs, transforms.ORDER_LINE_PAIRS_SQL),
    (merges.incremental_upsert, merges.LATEST_RECORDS_SQL),
    (merges.incremental_history, merges.NAME_VERSIONS_SQL),
    (merges.incremental_rollup, merges.DAILY_TOTALS_SQL),
    (merges.daily_partition_load, merges.PEOPLE_BY_DAY_SQL),
    (merges.mirror_sync, merges.SYNCED_MIRROR_SQL),
    (merges.mirror_drift_audit, merges.MIRROR_DRIFT_SQL),
    (merges.mirror_repair, merges.REPAIRED_MIRROR_SQL),
    (merges.change_log_sync, merges.CHANGED_PEOPLE_SQL),
    (outputs.load_committed_chunks, outputs.LOADED_ROWS_SQL),
    (outputs.committed_output_read, outputs.COMMITTED_ROWS_SQL),
    (outputs.output_folder_audit, outputs.FOLDER_STATUS_SQL),
    (outputs.output_compaction, outputs.DISTINCT_OUTPUT_SQL),
    (outputs.delivery_reconciliation, outputs.DELIVERY_RECONCILIATION_SQL),
    (outputs.backfill_undelivered, outputs.UNDELIVERED_RECORDS_SQL),
    (outputs.late_rows, outputs.LATE_ROWS_SQL),
    (outputs.delivery_latency, outputs.LATENCY_PERCENTILES_SQL),
    (monitoring.overlapping_launches, monitoring.OVERLAPS_SQL),
    (monitoring.launch_health, monitoring.JOB_HEALTH_SQL),
    (monitoring.run_time_model, monitoring.RUN_TIME_REGRESSION_SQL),
    (monitoring.cursor_profile, monitoring.CURSOR_PROFILES_SQL),
    (monitoring.out_of_order_profile, monitoring.ARRIVAL_LAGS_SQL),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    distributed_session = spark.newSession()
    for name, value in FORCE_DISTRIBUTED_CONF.items():
        distributed_session.conf.set(name, value)
    scenarios = {
        "sample": (spark, sample_folder),
        "awkward and split": (distributed_session, awkward_folder),
    }

    def compare(query, statement, tables):
        session, folder = scenarios[tables]
        assert_matches_sql(query(session, folder), statement, folder)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward and split"])
@pytest.mark.parametrize(
    ("query", "statement"),
    SQL_EQUIVALENTS,
    ids=[query.__name__ for query, _ in SQL_EQUIVALENTS],
)
def test_query_matches_sql_equivalent(request, comparisons, query, statement, tables):
    comparisons[request.node.name].result()
