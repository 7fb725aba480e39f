"""Validate sign-up requests and build person and account rows from the accepted ones."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import moment
from tillkeeper.functions.text import is_blank, looks_like_email, match_key, row_guid
from tillkeeper.operators.lookups import filter_by_kind
from tillkeeper.operators.ordered import with_row_number
from tillkeeper.operators.rows import union_all
from tillkeeper.operators.skew import skew_aware_join

ACCEPTED = "accepted"
DEFAULT_COUNTRY = "US"

# Maximum length of each stored column, in characters.
MAX_LENGTHS = {
    "first_name": 50,
    "last_name": 50,
    "email_address": 50,
    "phone": 25,
    "address_line1": 60,
    "city": 30,
    "postal_code": 15,
}


@dataclass(frozen=True)
class MaxIds:
    """The highest ids in use. New ids are assigned sequentially after these."""

    customer_id: int = 0
    business_entity_id: int = 0
    address_id: int = 0


def validate_requests(
    requests: DataFrame,
    persons: DataFrame,
    lookups: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate and deduplicate requests, adding outcome and state_province_id.

    The outcome is 'accepted' or the first failed check, as if requests were processed sequentially
    in request_id order: an email belongs to the first accepted request that uses it.
    The country defaults to 'US' only if the country_region column is absent.
    If `keep` is given, only those request columns are retained.
    """
    country = (
        "country_region"
        if "country_region" in requests.columns
        else F.lit(DEFAULT_COUNTRY)
    )
    with_keys = requests.withColumns(
        {
            "email_key": match_key("email_address"),
            "state_key": match_key("state_province"),
            "country_key": match_key(country),
        }
    )
    with_state = skew_aware_join(
        with_keys, _get_state_lookup(lookups), ["state_key", "country_key"], "left"
    )
    email_owners = _resolve_email_owners(
        with_state, _find_existing_emails(with_keys, persons)
    )
    with_email_owner = skew_aware_join(
        with_state, email_owners, "email_key", "left", with_keys
    )
    is_duplicate = F.col("is_taken") | (F.col("first_request_id") < F.col("request_id"))
    return with_email_owner.select(
        *(keep or requests.columns),
        _validation_outcome(is_duplicate).alias("outcome"),
        "state_province_id"
    ).distinct()


def assign_ids(
    accepted_requests: DataFrame, lookups: DataFrame, max_ids: MaxIds
) -> DataFrame:
    """Assign sequential ids in request_id order and add the address and phone type ids.

    The address type is 'Home', which must exist in `lookups`. The phone type is 'Cell', falling
    back to the lowest phone type id. The `position` column holds the 1-based row number.
    """
    address_type_id, phone_type_id = lookups.agg(
        _min_lookup_id("address_type", "home"),
        F.coalesce(_min_lookup_id("phone_type", "cell"), _min_lookup_id("phone_type")),
    ).first()
    if address_type_id is None and not accepted_requests.isEmpty():
        raise ValueError("lookups has no address type named 'Home'")
    position = F.col("position")
    return with_row_number(accepted_requests, "position", "request_id").withColumns(
        {
            "customer_id": position + max_ids.customer_id,
            "business_entity_id": position + max_ids.business_entity_id,
            "address_id": position + max_ids.address_id,
            "account_number": F.format_string("AC%08d", position + max_ids.customer_id),
            "address_type_id": F.lit(address_type_id).cast("long"),
            "phone_number_type_id": F.lit(phone_type_id).cast("long"),
        }
    )


def build_person_rows(new_customers: DataFrame, run_time: datetime) -> DataFrame:
    """Build `persons` rows from the output of `assign_ids`, omitting unpopulated columns."""
    address = F.struct(
        "address_id",
        "address_type_id",
        "address_line1",
        "city",
        "state_province_id",
        "postal_code",
    )
    return new_customers.select(
        "business_entity_id",
        F.lit("IN").alias("person_type"),
        F.lit(False).alias("name_style"),
        "first_name",
        "last_name",
        F.lit(0).alias("email_promotion"),
        F.array("email_address").alias("emails"),
        F.array(
            F.struct(F.col("phone").alias("phone_number"), "phone_number_type_id")
        ).alias("phones"),
        F.array(address).alias("addresses"),
        row_guid("persons", "business_entity_id").alias("rowguid"),
        moment(run_time).alias("modified_date"),
    )


def with_account_columns(new_customers: DataFrame, run_time: datetime) -> DataFrame:
    """Add the remaining `customer_accounts` columns to the output of `assign_ids`."""
    return new_customers.withColumns(
        {
            "person_id": F.col("business_entity_id"),
            "store_id": F.lit(None).cast("long"),
            "territory_id": F.lit(None).cast("long"),
            "rowguid": row_guid("customer_accounts", "customer_id"),
            "modified_date": moment(run_time),
        }
    )


def _validation_outcome(is_duplicate: Column) -> Column:
    is_too_long = F.greatest(
        *(F.length(column) > limit for column, limit in MAX_LENGTHS.items())
    )
    return (
        F.when(is_blank("first_name"), "blank_first_name")
        .when(is_blank("last_name"), "blank_last_name")
        .when(~looks_like_email("email_address"), "invalid_email")
        .when(is_duplicate, "duplicate_email")
        .when(is_blank("address_line1"), "blank_address")
        .when(F.col("state_province_id").isNull(), "unknown_state")
        .when(is_too_long, "too_long")
        .otherwise(ACCEPTED)
    )


def _get_state_lookup(lookups: DataFrame) -> DataFrame:
    return (
        filter_by_kind(lookups, "state_province")
        .groupBy(
            match_key("lookup_name").alias("state_key"),
            match_key("scope_code").alias("country_key"),
        )
        .agg(F.min("lookup_id").alias("state_province_id"))
    )


def _find_existing_emails(requests: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the requested emails that already exist in `persons`.

    Filtering to the requested emails avoids shuffling all emails for a small batch.
    """
    emails = persons.select(F.explode("emails").alias("email")).select(
        match_key("email").alias("email_key"), F.lit(True).alias("is_taken")
    )
    return skew_aware_join(
        emails, requests.select("email_key").distinct(), "email_key", "left_semi"
    )


def _resolve_email_owners(requests: DataFrame, existing_emails: DataFrame) -> DataFrame:
    """Return, per email, whether it already exists and its first otherwise valid request_id."""
    valid_requests = requests.filter(
        _validation_outcome(F.lit(False)) == ACCEPTED
    ).select("email_key", "request_id")
    return (
        union_all([existing_emails, valid_requests])
        .groupBy("email_key")
        .agg(
            F.bool_or("is_taken").alias("is_taken"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def _min_lookup_id(kind: str, name: str | None = None) -> Column:
    condition = F.col("kind") == kind
    if name is not None:
        condition &= match_key("lookup_name") == name
    return F.min(F.when(condition, F.col("lookup_id")))
