"""Where the jobs write: one folder holding the call table and its companions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from dialtrail.session import new_run_dir


@dataclass(frozen=True)
class Warehouse:
    """Paths of the tables a job writes under one root folder."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse for one run of ``job`` under the shared folder."""
        return cls(new_run_dir(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def calls(self) -> str:
        return self.path("web_calls")

    @property
    def campaigns(self) -> str:
        return self.path("campaigns")

    @property
    def sites(self) -> str:
        return self.path("sites")

    @property
    def campaigns_staging(self) -> str:
        return self.path("campaigns_feed")

    @property
    def sites_staging(self) -> str:
        return self.path("sites_feed")

    @property
    def quarantine(self) -> str:
        return self.path("call_rejects")

    @property
    def failures(self) -> str:
        return self.path("feed_failures")

    @property
    def audit(self) -> str:
        return self.path("run_audit")

    @property
    def violations(self) -> str:
        return self.path("key_violations")
