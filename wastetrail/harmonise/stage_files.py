"""CSV staging files, one dataset per register, for downstream stages and external tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wastetrail.operators.reshape import union_by_name
from wastetrail.parallel import run_in_parallel
from wastetrail.registers import (
    RECORD_COLUMNS,
    REGISTERS,
    Register,
    register_for_country,
)
from wastetrail.storage.table import CSV, Table
from wastetrail.storage.workspace import Workspace


def write_stage_files(records: DataFrame, workspace: Workspace) -> None:
    """Overwrite each register's CSV dataset. A record with an unknown country fails the job."""

    def write(register: Register) -> None:
        register_df = records.where(register_for_country("country") == register.name)
        _get_stage_table(workspace, register).replace(
            register_df.select("line_id", *RECORD_COLUMNS)
        )

    run_in_parallel(
        workspace.spark, *(partial(write, register) for register in REGISTERS)
    )


def read_stage_files(workspace: Workspace) -> DataFrame:
    """Read and union all registers' records with their original types.

    Empty strings are read back as null.
    """
    return union_by_name(
        _get_stage_table(workspace, register).read() for register in REGISTERS
    )


def _get_stage_table(workspace: Workspace, register: Register) -> Table:
    return workspace.table(f"stage_files/{register.name.lower()}", file_format=CSV)
