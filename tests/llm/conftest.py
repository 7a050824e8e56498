import pytest

from tests.llm.samples import SMALL_PARTITION_CONF
from tests.support import session_conf


@pytest.fixture
def small_parts(spark):
    with session_conf(spark, SMALL_PARTITION_CONF):
        yield
