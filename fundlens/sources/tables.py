"""Reading the security master's tables.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. A table may
also have rows appended by the load jobs; those live under
``<delta_root>/<name>/`` and are read together with the base dataset, so every
operator sees one table. Scans are lazy: Catalyst prunes the columns and pushes
the filters of each query into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fundlens.sources import deliveries

# Declared schemas of the stored tables (Spark DDL).
SCHEMAS = {
    "issuers": "issuer_id string, issuer_name string, issuer_alias string, "
    "country_id int, sector_id int, industry_id int",
    "securities": "security_id string, issuer_id string, ticker string, isin string, "
    "local_id string, sedol string, figi string, currency_id int, "
    "adr_per_share double, underlying_currency_id int",
    "funds": "fund_id int, fund_name string, account string, portfolio string",
    "positions": "fund_id int, security_id string, date date, source_id int, position double",
    "prices": "security_id string, date date, source_id int, price_type_id int, "
    "price double, loaded_at timestamp_ntz",
    "fx_rates": "currency_id int, date date, rate double",
    "transactions": "trade_id bigint, fund_id int, security_id string, trade_date date, "
    "type_id int, quantity double, net_amount_usd double",
    "vendor_quotes": "local_id string, date date, type_code string, dirty_price double, "
    "clean_price double, file_date date",
    "ratings": "row_id bigint, security_id string, source_id int, country_id int, "
    "grade_min double, grade_avg double, grade_max double, outlook_id int, date date",
    "targets": "row_id bigint, security_id string, recommendation_id int, "
    "target_price double, date date",
    "gscores": "row_id bigint, issuer_id string, g_score double, date date",
    "estimates": "estimate_id string, issuer_id string, account_id int, current int, "
    "forecast_date date, estimates array<struct<period:string,value:string>>",
    # Inputs kept outside the master by many desks; a job that needs one reads
    # it from the same root when it is present.
    "analysts": "analyst_id bigint, analyst_name string, date_out date, mail string",
    "coverage": "row_id bigint, issuer_id string, analyst_id bigint, date_in date",
    "deliveries": "subject_id string, kind string, date date, file_date date, score double, "
    "old_grade double, new_grade double, volume_usd double, data array<struct<topic:string,points:double>>",
    "esg_forms": "issuer_id string, date date, original_score double, "
    "data array<struct<topic:string,points:double>>",
    "gscore_upload": "issuer_id string, g_score double, date date",
    "security_log": "security_id string, date date",
    "rating_runs": "run_id bigint, run_date date",
    "rating_migrations": "security_id string, date date, grade_new int, grade_old int, "
    "rating_new string, rating_old string",
    "equity_volumes": "security_id string, date date, volume_usd double",
    "bond_volumes": "security_id string, date date, volume_usd double",
}


class Tables:
    """Lazy reader of the security master's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, delta_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delta_root = delta_root.rstrip("/") if delta_root else None
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def delta_path(self, name: str) -> str | None:
        return f"{self.delta_root}/{name}" if self.delta_root else None

    def has(self, name: str) -> bool:
        """Whether the table exists under the root (or has appended rows)."""
        if name in self._frames:
            return True
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def input(self, name: str, given: DataFrame | None = None) -> DataFrame:
        """``given`` when a frame is passed, else the table ``name`` under the root, else the
        records of that kind in ``deliveries``."""
        if given is not None:
            return given
        if not self.has(name):
            if name in deliveries.INPUTS and self.has("deliveries"):
                return deliveries.INPUTS[name](self.read("deliveries"))
            raise FileNotFoundError(f"table {name!r} is not under {self.root}; pass it as a DataFrame")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """The table as one DataFrame: base rows plus any appended rows."""
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def refresh(self, name: str | None = None) -> None:
        """Forget cached plans so that the next read lists newly appended files."""
        if name is None:
            self._frames.clear()
        else:
            self._frames.pop(name, None)

    def _load(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        frame = reader.parquet(self.path(name))
        delta = self.delta_path(name)
        if delta:
            try:
                extra = self.spark.read.schema(frame.schema).parquet(delta)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                return frame  # nothing appended yet
            frame = frame.unionByName(extra)
        return frame

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.read(name)
