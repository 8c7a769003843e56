"""Activity and value reports against their DuckDB statements."""

import pytest

from clickworth.plans import activity as A
from tests.compare import assert_same

CASES = ["daily_activity", "hourly_weekday_activity", "category_funnel", "top_products_by_buys",
         "first_touch_paths", "category_value_share", "session_value_by_first_touch_hour",
         "user_value_summary", "label_by_buy_count", "session_size_distribution", "cart_abandonment"]


@pytest.mark.parametrize("name", CASES)
def test_report(spark, data_dir, name):
    job = getattr(A, f"{name}_job")
    assert_same(job(spark, data_dir), getattr(A, f"{name.upper()}_SQL"), data_dir)
