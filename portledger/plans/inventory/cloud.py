"""Search a cloud dashboard's inventory of organizations, networks and devices."""

import logging
import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    posexplode,
    when,
)

from portledger.functions.patterns import matches_device_name, matches_name
from portledger.operators.joins import lookup_join
from portledger.operators.ranking import get_latest_per_key
from portledger.sources.responses import extract_json_path, documents

logger = logging.getLogger(__name__)

# Product types supported by the dashboard.
PRODUCT_TYPES = (
    "wireless",
    "appliance",
    "switch",
    "systemsManager",
    "camera",
    "cellularGateway",
    "sensor",
    "secureConnect",
)
# Patterns for a full serial number and for the prefix of an organization id.
SERIAL_PATTERN = re.compile(r"[0-9A-Z]{4}-[0-9A-Z]{4}-[0-9A-Z]{4}")
ORGANIZATION_ID_PATTERN = re.compile(r"[0-9]{6}")


@dataclass(frozen=True)
class DeviceFilter:
    """Device filter criteria, combined with AND. Fields set to `None` are ignored.

    `network`, `model` and `name` are globs or regular expressions, and `name` may also be a plain word. `serial`
    is a substring of a serial number. `models`, `types` and `serials` match exact values.
    """

    network: str | None = None
    name: str | None = None
    model: str | None = None
    serial: str | None = None
    models: Sequence[str] | None = None
    types: Sequence[str] | None = None
    serials: Sequence[str] | None = None

    def condition(self) -> Column:
        """Return the filter as a boolean column expression."""
        criteria = [
            (self.network, lambda pattern: matches_name("network", pattern)),
            (self.name, lambda pattern: matches_device_name("name", pattern)),
            (self.model, lambda pattern: matches_name("model", pattern)),
            (self.serial, lambda substring: col("serial").contains(substring)),
            (self.models, lambda models: col("model").isin(list(models))),
            (
                self.types,
                lambda types: col("product_type").isin(
                    _filter_valid_values(types, PRODUCT_TYPES.count, "product type")
                ),
            ),
            (
                self.serials,
                lambda serials: col("serial").isin(
                    _filter_valid_values(serials, SERIAL_PATTERN.fullmatch, "serial")
                ),
            ),
        ]
        return reduce(
            operator.and_,
            [
                build_predicate(value)
                for value, build_predicate in criteria
                if value is not None
            ],
            lit(True),
        )


def _filter_valid_values(
    values: Sequence[str], is_valid: Callable[[str], object], kind: str
) -> list[str]:
    for value in values:
        if not is_valid(value):
            logger.warning("Ignoring invalid %s %r.", kind, value)
    return [value for value in values if is_valid(value)]


def _get_latest_records(
    responses: DataFrame, resource: str, key: str, fields_ddl: str
) -> DataFrame:
    elements = posexplode(
        extract_json_path("$", f"array<struct<{key}:string,{fields_ddl}>>")
    )
    exploded_df = (
        documents(responses, resource)
        .select("response_id", elements)
        .select("response_id", "pos", "col.*")
    )
    return get_latest_per_key(
        exploded_df.dropna(subset=key), [key], ["response_id", "pos"]
    ).drop("response_id", "pos")


def _get_networks(responses: DataFrame, organization_id: str) -> DataFrame:
    networks = _get_latest_records(
        responses,
        "networks",
        "id",
        "organizationId:string,name:string,url:string,tags:array<string>",
    )
    return networks.where(col("organizationId") == organization_id)


def _explode_matching_searches(
    df: DataFrame, output_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    matched_searches = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.withColumn(output_column, explode(matched_searches))


def search_organizations(responses: DataFrame, query: str = "*") -> DataFrame:
    """Return the organizations matching `query`, by id if it starts with six digits and by name otherwise."""
    is_match = (
        col("id") == query
        if ORGANIZATION_ID_PATTERN.match(query)
        else matches_name("name", query)
    )
    return _get_latest_records(
        responses, "organizations", "id", "name:string,url:string"
    ).where(is_match)


def get_single_organization(responses: DataFrame, query: str) -> Row:
    """Return the organization matching `query`. Raise unless there is exactly one, to avoid searching the wrong one."""
    matches = search_organizations(responses, query).take(2)
    if len(matches) != 1:
        raise ValueError(
            f"{query!r} must match exactly one organization, but matches {'several' if matches else 'none'}."
        )
    return matches[0]


def search_networks(
    responses: DataFrame, organization: str, patterns: Sequence[str]
) -> DataFrame:
    """Search the organization's networks by name, returning one row per `pattern` and matching network."""
    organization_row = get_single_organization(responses, organization)
    conditions = {pattern: matches_name("name", pattern) for pattern in patterns}
    return _explode_matching_searches(
        _get_networks(responses, organization_row["id"]), "pattern", conditions
    ).select(
        "pattern",
        "id",
        "name",
        "url",
        "tags",
        lit(organization_row["name"]).cast("string").alias("organization"),
    )


def search_devices(
    responses: DataFrame, organization: str, searches: Mapping[str, DeviceFilter]
) -> DataFrame:
    """Search the organization's devices, returning one row per named `search` and matching device."""
    organization_id = (
        organization
        if ORGANIZATION_ID_PATTERN.match(organization)
        else get_single_organization(responses, organization)["id"]
    )
    networks = _get_networks(responses, organization_id).select(
        col("id").alias("networkId"), col("name").alias("network")
    )
    devices = _get_latest_records(
        responses,
        "devices",
        "serial",
        "name:string,mac:string,model:string,productType:string,networkId:string",
    ).withColumnRenamed("productType", "product_type")
    conditions = {
        name: device_filter.condition() for name, device_filter in searches.items()
    }
    return _explode_matching_searches(
        lookup_join(devices, networks, "networkId", "inner"), "search", conditions
    ).select("search", "serial", "name", "mac", "model", "product_type", "network")
