"""Demand forecast XML documents.

Each document holds ``Document/DocBody`` with repeated ``ZonalDemands``
elements (a delivery date and ``ZonalDemand`` children); the first child's
``Total/Demand`` entries give hour-ending and MW.  Spark's built-in XML parser
(``from_xml``) reads the documents inside the tasks that scan them; namespace
prefixes are ignored, and documents that are not well-formed land in a
corrupt-record column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
# The corrupt-record field goes last: the parser reads leading underscore
# fields as attributes.
REPORT_SCHEMA = (
    "DocBody STRUCT<ZonalDemands: ARRAY<STRUCT<DeliveryDate: STRING, "
    "ZonalDemand: ARRAY<STRUCT<Total: STRUCT<Demand: ARRAY<STRUCT<DeliveryHour: STRING, "
    f"EnergyMW: STRING>>>>>>>>, {CORRUPT} STRING"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreNamespace": "true"}


def parse_report(xml: str = "xml") -> Column:
    """The parsed document; ``doc._corrupt_record`` is set when it is not well-formed."""
    return F.from_xml(F.col(xml), REPORT_SCHEMA, XML_OPTIONS)


def well_formed(doc: str = "doc") -> Column:
    return F.col(doc).isNotNull() & F.col(f"{doc}.{CORRUPT}").isNull()


def issue_date_from_name(file_name: str = "file_name") -> Column:
    """The issue date written as ``_YYYYMMDD.xml`` at the end of the file name."""
    digits = F.regexp_extract(F.col(file_name), r"_(\d{8})\.xml$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def report_hours(doc: str = "doc", max_days: int = 35) -> Column:
    """``date, hour, demand`` of every hour entry of the first ``max_days`` days, in document order.

    Only a day's first ``ZonalDemand`` counts; an empty value is a null demand.
    """
    def day_hours(day: Column) -> Column:
        entries = F.filter(F.coalesce(day["ZonalDemand"][0]["Total"]["Demand"], F.array()), lambda e: e.isNotNull())
        return F.transform(entries, lambda e: F.struct(
            F.try_to_date(F.trim(day["DeliveryDate"])).alias("date"),
            F.trim(e["DeliveryHour"]).try_cast("int").alias("hour"),
            F.trim(e["EnergyMW"]).try_cast("int").alias("demand")))

    days = F.slice(F.col(f"{doc}.DocBody.ZonalDemands"), 1, max_days)
    return F.flatten(F.transform(F.filter(days, lambda d: d.isNotNull()), day_hours))


def day_entries(doc: str = "doc", max_days: int = 35) -> Column:
    """The first ``max_days`` ZonalDemands elements, in document order."""
    return F.slice(F.col(f"{doc}.DocBody.ZonalDemands"), 1, max_days)
