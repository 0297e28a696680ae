"""Quarantine sink for invalid records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.schemas import ENVELOPE_SCHEMA, POSITION_COLUMNS, string_struct
from millrace.sources.files import SharedPath
from millrace.sources.folders import BatchFolder

_REJECTED_SCHEMA = StructType([*ENVELOPE_SCHEMA, *string_struct("verdict")])


class BadRecordError(ValueError):
    """Raised when a job encounters an invalid record in strict mode."""


@dataclass(frozen=True)
class RejectSink:
    """Stores invalid records with their raw bytes, position and verdict; fails fast if strict."""

    path: SharedPath
    strict: bool = False

    def screen(
        self, decoded: DataFrame, *verdicts: str, token: str | None = None
    ) -> DataFrame:
        """Quarantine records with any of the given verdicts and return the rest.

        Call this before any other write, so that a strict job fails without partial output.
        """
        is_invalid = col("verdict").isin(*verdicts)
        invalid = decoded.filter(is_invalid)
        if not self.strict:
            BatchFolder(self.path, _REJECTED_SCHEMA).append(invalid, token)
        elif (
            first := invalid.select("verdict", *POSITION_COLUMNS)
            .orderBy(*POSITION_COLUMNS)
            .first()
        ):
            raise BadRecordError(
                f"{first.verdict} record in {first.topic}, "
                f"partition {first.partition_no}, offset {first.offset_no}"
            )
        return decoded.filter(~is_invalid)

    def read(self) -> DataFrame:
        """Read all quarantined records."""
        return BatchFolder(self.path, _REJECTED_SCHEMA).read()
