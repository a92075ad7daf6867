"""Jobs that load exports and the product master. Invalid input leaves the store unchanged."""

from pyspark.sql import DataFrame

from salesift.jobs.cleanup import validate_inputs
from salesift.operators.constraints import enforce
from salesift.plans.ingest import parse_export_records, get_malformed_lines
from salesift.plans.master import (
    is_valid_update,
    check_master_constraints,
    apply_master_updates,
)
from salesift.sources.csv import read_file_lines
from salesift.sources.scratch import materialize, scratch_scope
from salesift.sources.store import Store, Version


def load_raw_tables(export: DataFrame, master: DataFrame, store: Store) -> Version:
    """Publish the inputs unchanged as ``export`` and ``master`` if their keys pass validation."""
    draft = store.draft()
    draft.write(export=export, master=master)
    validate_inputs(draft["export"], draft["master"])
    return draft.publish()


def write_export(
    export: DataFrame, store: Store, file_format: str = "parquet"
) -> Version:
    """Publish ``export`` as a new version and expire the previous version immediately."""
    draft = store.keeping(1).draft()
    draft.write(export=export, file_format=file_format)
    return draft.publish()


@scratch_scope()
def ingest_csv_files(path: str, store: Store) -> Version:
    """Run :func:`ingest_csv_lines` on a file, directory or glob pattern."""
    return ingest_csv_lines(
        materialize(read_file_lines(store.spark, path), "file-lines"), store
    )


@scratch_scope()
def ingest_csv_lines(file_lines: DataFrame, store: Store) -> Version:
    """Publish parsed records as ``export`` and malformed lines as ``quarantine``."""
    draft = store.draft()
    quarantine = get_malformed_lines(file_lines).hint("rebalance")
    draft.write(export=parse_export_records(file_lines), quarantine=quarantine)
    return draft.publish()


def load_master(master: DataFrame, store: Store, **extra_tables: DataFrame) -> Version:
    """Publish ``master`` and any extra tables. Fail if the master has nulls or duplicate SKUs."""
    draft = store.draft()
    draft.write(master=master, **extra_tables)
    enforce(check_master_constraints(draft["master"]))
    return draft.publish()


def upsert_master(updates: DataFrame, store: Store) -> Version:
    """Upsert updates into the stored ``master``, writing incomplete ones to ``quarantine``."""
    merged = apply_master_updates(store.current()["master"], updates)
    return load_master(merged, store, quarantine=updates.filter(~is_valid_update()))
