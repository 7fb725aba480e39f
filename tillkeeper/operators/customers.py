"""Reports on customers, their orders and their contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillkeeper.functions.dates import Period
from tillkeeper.functions.text import is_blank, match_key, phone_digits
from tillkeeper.operators.graphs import connected_components
from tillkeeper.operators.sales import orders_in
from tillkeeper.operators.skew import skew_aware_join
from tillkeeper.sources.scratch import materialize


def with_person(
    accounts: DataFrame,
    persons: DataFrame,
    *extra_columns: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join accounts to persons, adding first_name, last_name and any `extra_columns`."""
    person_details = persons.select(
        F.col("business_entity_id").alias("person_id"),
        "first_name",
        "last_name",
        *extra_columns,
    )
    return skew_aware_join(accounts, person_details, "person_id", how, keys_like)


def summarize_purchases(orders: DataFrame) -> DataFrame:
    """Aggregate orders by customer_id into number_of_orders, total_spent and last_order_date."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("number_of_orders"),
        F.sum("total_due").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )


def get_orders_with_customers(
    orders: DataFrame, accounts: DataFrame, persons: DataFrame, period: Period
) -> DataFrame:
    """Return orders in `period` with account number and customer name, by total_due descending.

    Orders from customers without a person record are excluded.
    """
    customers = with_person(
        accounts.select("customer_id", "person_id", "account_number"), persons
    )
    period_orders = orders_in(orders, period).select(
        "sales_order_id", "order_date", "total_due", "customer_id"
    )
    return (
        skew_aware_join(period_orders, customers, "customer_id")
        .drop("customer_id", "person_id")
        .orderBy(F.desc("total_due"), "sales_order_id")
    )


def repeat_customers(
    orders: DataFrame, accounts: DataFrame, persons: DataFrame, order_threshold: int = 2
) -> DataFrame:
    """Summarize customers with more than `order_threshold` orders, by total_spent descending.

    Customers without a person record are excluded.
    """
    summary = summarize_purchases(orders).filter(
        F.col("number_of_orders") > order_threshold
    )
    account_keys = accounts.select("customer_id", "person_id")
    return (
        with_person(
            summary.join(account_keys, "customer_id"), persons, keys_like=account_keys
        )
        .select("customer_id", "first_name", "last_name", *summary.columns[1:])
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def build_contact_profiles(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Return one row per account and combination of its person's emails, phones and addresses."""
    account_keys = accounts.select("customer_id", "person_id")
    return (
        with_person(account_keys, persons, "emails", "phones", "addresses")
        .withColumn("email", F.explode("emails"))
        .withColumn("phone", F.explode("phones.phone_number"))
        .withColumn("address", F.explode("addresses"))
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "address.address_line1",
            "address.city",
            "address.postal_code",
        )
    )


def find_duplicate_persons(persons: DataFrame) -> DataFrame:
    """Cluster persons who share an email or phone number, directly or transitively.

    Each person is linked only to the lowest id sharing the contact, so a switchboard number adds
    one edge per person instead of one per pair. The cluster_id is the lowest id in the cluster.
    """
    # The prefix keeps an email made only of digits from matching a phone number.
    email_keys = F.transform(
        "emails",
        lambda email: F.when(~is_blank(email), F.concat(F.lit("@"), match_key(email))),
    )
    phone_keys = F.transform("phones.phone_number", phone_digits)
    contacts = materialize(
        persons.select(
            F.col("business_entity_id").alias("node"),
            F.explode(
                F.flatten(F.array_compact(F.array(email_keys, phone_keys)))
            ).alias("contact"),
        ).filter(F.col("contact").isNotNull())
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("node").alias("target"), F.max("node").alias("highest"))
        .filter(F.col("target") < F.col("highest"))
    )
    edges = skew_aware_join(contacts, shared_contacts, "contact").select(
        "node", "target"
    )
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return skew_aware_join(members, clusters, "component").select(
        F.col("node").alias("business_entity_id"), "cluster_id", "cluster_size"
    )
