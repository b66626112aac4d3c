"""One load of property and unit records that arrived together, in their order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.operators.lookup import url_key
from leasegrid.operators.property_load import screen_property_records, upsert_properties
from leasegrid.operators.unit_load import load_tables, plan_unit_load
from leasegrid.session import checkpointed
from leasegrid.sources.warehouse import Snapshot, Warehouse


def load_listing_records(warehouse: Warehouse, property_records: DataFrame, unit_records: DataFrame, load_id: str) -> None:
    """Upsert the properties, then load the units, visible all at once.

    A unit record that arrived before the first accepted record of its property
    is rejected, just as if each record had been loaded on its own. At equal
    times the property comes first.
    """
    def plan(state: Snapshot) -> dict[str, DataFrame]:
        companies, stored = state.table("management_companies"), state.table("properties")
        accepted, _ = screen_property_records(property_records, companies)
        born = (accepted.groupBy(url_key(F.col("url")).alias("property_url")).agg(F.min("fetched_at").alias("_born"))
                .join(stored.select(F.col("url").alias("property_url")), "property_url", "left_anti"))
        loaded_at = property_records.agg(F.max("fetched_at")).first()[0]
        properties, property_rejects = upsert_properties(property_records, companies, stored, loaded_at)
        properties = properties.transform(checkpointed)

        dated = unit_records.join(born, "property_url", "left").withColumn(
            "_early", F.coalesce(F.col("fetched_at") < F.col("_born"), F.lit(False))).transform(checkpointed)
        early = dated.filter("_early").select("record_id", F.lit("unknown_property").alias("reason"))
        tables = load_tables(plan_unit_load(dated.filter("NOT _early").select(*unit_records.columns), properties, state))
        return tables | {
            "properties": properties,
            "unit_load_rejects": tables["unit_load_rejects"].unionByName(early),
            "property_load_rejects": property_rejects,
        }

    warehouse.load(load_id, plan)
