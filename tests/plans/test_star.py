"""Tests that star schema surrogate keys are unique and stable across loads."""

from tests.comparison import to_row_multiset
from tests.rows import silver, stopped_at, update
from ticketlake.plans.star import publish_star_schema, read_star_schema


def test_surrogate_keys_are_stable_and_new_members_get_higher_keys(lake):
    def overwrite_silver(*locations):
        rows = (
            update(str(i), "x", None, location=location)
            for i, location in enumerate(locations)
        )
        lake.silver().overwrite(silver(lake.spark, *rows))

    def publish_and_get_keys() -> dict:
        publish_star_schema(lake)
        pairs = to_row_multiset(read_star_schema(lake), "location", "location_key")
        assert pairs.total() == lake.silver().read().count()
        assert (
            len(pairs)
            == len({location for location, _ in pairs})
            == len({key for _, key in pairs})
        )
        return dict(pairs.keys())

    overwrite_silver("Rome", "Rome", None)
    initial_keys = publish_and_get_keys()
    overwrite_silver("Oslo", "Rome", "rome", "", None, None)
    with stopped_at("fact_request_versions"):
        publish_star_schema(lake)
    updated_keys = publish_and_get_keys()
    assert (
        initial_keys.items() < updated_keys.items() and min(initial_keys.values()) > 0
    )
    assert min(updated_keys[location] for location in ("Oslo", "rome", "")) > max(
        initial_keys.values()
    )
    assert (publish_and_get_keys(), lake.table("gold", "dim_location").version) == (
        updated_keys,
        2,
    )
