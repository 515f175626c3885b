"""waybill: incremental shipment-event analytics on Spark.

JSON event feeds about shipments are validated against their feed schema,
invalid documents are quarantined, redeliveries are removed, deterministic
keys are derived, and current-state shipment tables are maintained with
file lineage, a run ledger and data-quality checks.  Every step is a
DataFrame transformation, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
