"""Format of the incoming passenger CSV files."""

from foldwise.passengers.columns import KEY, LABEL
from foldwise.sources.manifests import DeliveryFormat
from foldwise.sources.tables import table_schema


def passenger_format() -> DeliveryFormat:
    """Return the passenger delivery format: the training table's schema, with three required columns."""
    return DeliveryFormat(
        table_schema("passengers_train"), LABEL, required=(KEY, "group_size", LABEL)
    )
