"""Fixtures that make small inputs exercise the code paths used for large inputs."""

import pytest


@pytest.fixture
def many_ranges(set_conf):
    """Disable AQE partition coalescing so that a sort keeps multiple range partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
