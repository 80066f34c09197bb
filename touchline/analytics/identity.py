"""Identity resolution: group transitively linked browser and device ids into persons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from touchline.operators.attribution import attribute, count_events_and_users
from touchline.operators.components import connected_components
from touchline.operators.logs import union_logs, split_logs
from touchline.operators.skew import find_hot_keys
from touchline.session import materialize, scratch_folder


def resolve_persons(links: DataFrame) -> DataFrame:
    """Map each linked ``user_id`` to its ``person_id`` (the smallest id in its component) and ``person_size``."""
    return connected_components(links, "user_id", "linked_user_id").select(
        col("id").alias("user_id"),
        col("component").alias("person_id"),
        col("size").alias("person_size"),
    )


def cross_device_reports(
    events: DataFrame, impressions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Count attributed events and persons, matching events to impressions across a person's devices.

    An unlinked id is treated as its own person. Hot keys are detected again after the ids are
    remapped, because one shared device can merge many ordinary users into a single hot key.
    """
    logs = union_logs(events, impressions)
    id_mapping = persons.filter("user_id != person_id").select("user_id", "person_id")
    person_logs = (
        find_hot_keys(["user_id"], logs)
        .join(logs, id_mapping, "left")
        .withColumn("user_id", coalesce("person_id", "user_id"))
        .drop("person_id")
    )
    with scratch_folder(events.sparkSession, "cross-device") as folder:
        attributions = attribute(*split_logs(materialize(person_logs, folder)))
        return materialize(
            count_events_and_users(attributions).withColumnRenamed("users", "persons")
        )
