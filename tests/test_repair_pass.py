"""A repair judges the stored bookings in one pass; all rows are made up for the test."""

import seed
from pyspark.sql import functions as F

from lodgewise.plans import loads
from lodgewise.session import new_work_dir


def test_customers_are_read_once(spark):
    store = loads.BookingStore(spark, new_work_dir(spark, "repair-once"))
    loads.write_bookings_table(seed.bookings(spark), store.bookings)
    customers, seen = seed.customers(spark), spark.sparkContext.accumulator(0)

    def noted(customer: str) -> str:
        seen.add(1)
        return customer

    counted = customers.select(F.udf(noted).asNondeterministic()("customer_id").alias("customer_id"))
    assert loads.repair_bookings(store, seed.lodgings(spark), counted).count() == seed.bookings(spark).count()
    assert 0 < seen.value < 2 * customers.count()
