"""Schemas and constraints for every table the library reads or writes.

The prefix before the first underscore in a table name is its namespace:

- `stg`: staged source lines, with all source fields as strings
- `rej`: staged lines rejected by a load, with the reject reason
- `dds`: typed dimensions and facts
- `dm`: daily and monthly marts
- `raw` and `mart`: the order database and its spend report
- `ops`: load reports and streaming job state
- `model`: fitted models and their quality metrics

Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"

# Maximum lengths of the string columns in marts.
_MART_MAX_LENGTHS = {
    "platform": 50,
    "website": 255,
    "status": 20,
    "client_name": 255,
    "industry": 100,
    "manager": 100,
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with its schema and constraints.

    Attributes:
        columns: ordered mapping of column name to Spark SQL type.
        key: the columns that uniquely identify a row.
        period: the date column used to scope overwrites and prune reads.
        required: columns that must not be null.
        stamp: the audit timestamp column, set to the write time when missing from the input.
        defaults: SQL defaults for other columns missing from the input. Explicit nulls are preserved.
        max_lengths: maximum lengths of string columns, in code points.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    period: str | None = None
    required: tuple[str, ...] = ()
    stamp: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def namespace(self) -> str:
        return self.name.partition("_")[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]

    @property
    def unstamped_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.stamp]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """All unique keys: the declared key, plus `id` if it is a required column."""
        return list(
            dict.fromkeys(
                filter(None, [("id",) if "id" in self.required else (), self.key])
            )
        )

    def without_limits(self) -> Table:
        """Return a copy without string length limits, for rows that must be accepted as is."""
        return replace(self, max_lengths={})

    def extended(self, **columns: str) -> Table:
        """Return a copy with additional columns, which read as null for rows written without them."""
        return replace(self, columns={**self.columns, **columns})


def _staging_table(name: str, *fields: str) -> Table:
    columns = {
        "line_id": "bigint",
        **dict.fromkeys(fields, "string"),
        "file_date": "date",
        "loaded_at": TIME,
    }
    return Table(
        name,
        columns,
        period="file_date",
        required=("line_id", "file_date"),
        stamp="loaded_at",
    )


def _reject_table(staging: Table, **reason_columns: str) -> Table:
    name = staging.name.replace("stg_", "rej_", 1)
    return Table(
        name,
        {**staging.columns, **reason_columns},
        key=("line_id",),
        period="file_date",
    )


def _mart_table(name: str, key: tuple[str, ...], **columns: str) -> Table:
    limits = {
        column: _MART_MAX_LENGTHS[column]
        for column, data_type in columns.items()
        if data_type == "string"
    }
    return Table(
        name,
        {**columns, "updated_at": TIME},
        key,
        key[0],
        key[:1],
        stamp="updated_at",
        max_lengths=limits,
    )


INBOX_FILES = Table(
    "inbox_files",
    {"folder": "string", "file_name": "string", "content": "string"},
    key=("folder", "file_name"),
)

STG_CLIENTS = _staging_table(
    "stg_clients", "id", "name", "website", "industry", "manager"
)
STG_CAMPAIGNS = _staging_table(
    "stg_campaigns", "id", "client_id", "platform", "type", "start_date"
)
STG_AD_STATS = _staging_table(
    "stg_ad_stats",
    "date",
    "campaign_id",
    "impressions",
    "clicks",
    "cost",
    "conversions",
)
STG_SITE_MONITORING = _staging_table(
    "stg_site_monitoring",
    "date",
    "client_id",
    "load_time_ms",
    "uptime_pct",
    "server_errors",
)

REJ_CLIENTS = _reject_table(STG_CLIENTS, reason="string")
REJ_CAMPAIGNS = _reject_table(STG_CAMPAIGNS, reason="string")
REJ_AD_STATS = _reject_table(STG_AD_STATS, reason="string", bad_column="string")
REJ_SITE_MONITORING = _reject_table(
    STG_SITE_MONITORING, reason="string", bad_column="string"
)
REJ_LATE_LINES = replace(REJ_AD_STATS, name="rej_late_lines")

DDS_CLIENTS = Table(
    "dds_clients",
    {
        "id": "string",
        "name": "string",
        "website": "string",
        "industry": "string",
        "manager": "string",
        "is_active": "boolean",
        "updated_at": TIME,
    },
    key=("id",),
    required=("id", "is_active"),
    stamp="updated_at",
    defaults={"is_active": "true"},
    max_lengths={
        "id": 50,
        "name": 255,
        "website": 255,
        "industry": 100,
        "manager": 100,
    },
)

DDS_CAMPAIGNS = Table(
    "dds_campaigns",
    {
        "id": "string",
        "client_id": "string",
        "platform": "string",
        "type": "string",
        "start_date": "date",
        "is_active": "boolean",
        "updated_at": TIME,
    },
    key=("id",),
    required=("id", "is_active"),
    stamp="updated_at",
    defaults={"is_active": "true"},
    max_lengths={"id": 50, "client_id": 50, "platform": 50, "type": 50},
)

# In both fact tables, `id` is the line_id of the staged source line. Imported rows keep their original ID.
DDS_FACT_ADVERTISING = Table(
    "dds_fact_advertising",
    {
        "id": "bigint",
        "report_date": "date",
        "campaign_id": "string",
        "impressions": "int",
        "clicks": "int",
        "cost": MONEY,
        "conversions": "int",
        "created_at": TIME,
    },
    key=("report_date", "campaign_id"),
    period="report_date",
    required=("id", "report_date", "campaign_id"),
    stamp="created_at",
    defaults=dict.fromkeys(("impressions", "clicks", "cost", "conversions"), "0"),
    max_lengths={"campaign_id": 50},
)

DDS_FACT_SITE_HEALTH = Table(
    "dds_fact_site_health",
    {
        "id": "bigint",
        "check_date": "date",
        "client_id": "string",
        "load_time_ms": "int",
        "uptime_pct": "decimal(5,2)",
        "server_errors": "int",
        "created_at": TIME,
    },
    key=("check_date", "client_id"),
    period="check_date",
    required=("id", "check_date", "client_id"),
    stamp="created_at",
    max_lengths={"client_id": 50},
)

DM_PLATFORM_STATS = _mart_table(
    "dm_platform_stats",
    ("report_date", "platform"),
    report_date="date",
    platform="string",
    avg_ctr="decimal(10,2)",
    avg_cpc="decimal(10,2)",
    clicks="bigint",
)

DM_SITE_RELIABILITY = _mart_table(
    "dm_site_reliability",
    ("report_date", "website"),
    report_date="date",
    website="string",
    avg_load_time="int",
    total_errors="bigint",
    status="string",
)

DM_CLIENT_KPI = _mart_table(
    "dm_client_kpi",
    ("report_month", "client_name", "industry"),
    report_month="date",
    client_name="string",
    industry="string",
    total_spend=MONEY,
    total_conversions="bigint",
    cpl=MONEY,
)

DM_AGENCY_FINANCE = _mart_table(
    "dm_agency_finance",
    ("report_month", "manager"),
    report_month="date",
    manager="string",
    active_clients="bigint",
    turnover=MONEY,
    commission=MONEY,
)

RAW_CLIENTS = Table(
    "raw_clients",
    {"id": "bigint", "name": "string", "registration_date": "date"},
    key=("id",),
    required=("id",),
    max_lengths={"name": 100},
)

RAW_ORDERS = Table(
    "raw_orders",
    {
        "id": "bigint",
        "client_id": "bigint",
        "amount": "decimal(10,2)",
        "order_date": "date",
    },
    key=("id",),
    required=("id",),
)

REJ_ORDERS = Table("rej_orders", RAW_ORDERS.columns, key=("id",))

MART_CLIENT_SPEND_REPORT = Table(
    "mart_client_spend_report",
    {"client_name": "string", "total_spent": MONEY, "generated_at": TIME},
    key=("generated_at", "client_name"),
    stamp="generated_at",
    max_lengths={"client_name": 100},
)

STAGING_TABLES = (STG_CLIENTS, STG_CAMPAIGNS, STG_AD_STATS, STG_SITE_MONITORING)
REJECT_TABLES = (REJ_CLIENTS, REJ_CAMPAIGNS, REJ_AD_STATS, REJ_SITE_MONITORING)
DIMENSION_TABLES = (DDS_CLIENTS, DDS_CAMPAIGNS)
FACT_TABLES = (DDS_FACT_ADVERTISING, DDS_FACT_SITE_HEALTH)
DDS_TABLES = (*DIMENSION_TABLES, *FACT_TABLES)
MART_TABLES = (DM_PLATFORM_STATS, DM_SITE_RELIABILITY, DM_CLIENT_KPI, DM_AGENCY_FINANCE)
RAW_TABLES = (RAW_CLIENTS, RAW_ORDERS)
WAREHOUSE_TABLES = (
    *STAGING_TABLES,
    *DDS_TABLES,
    *RAW_TABLES,
    *MART_TABLES,
    MART_CLIENT_SPEND_REPORT,
)

# Maps each child table to its foreign key column and the parent table whose `id` it references.
FOREIGN_KEYS = {
    DDS_CAMPAIGNS: ("client_id", DDS_CLIENTS),
    DDS_FACT_ADVERTISING: ("campaign_id", DDS_CAMPAIGNS),
    DDS_FACT_SITE_HEALTH: ("client_id", DDS_CLIENTS),
    RAW_ORDERS: ("client_id", RAW_CLIENTS),
}
