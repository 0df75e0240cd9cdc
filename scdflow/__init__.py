"""scdflow: layered customer-master ETL on Spark.

Raw feeds land in a bronze layer with lineage, are cleansed and validated into a
hub that keeps each entity's history as a type-2 slowly changing dimension,
and are published as reporting marts.  Every step is a DataFrame -> DataFrame
operator driven by an :class:`~scdflow.spec.EntitySpec`, so the same code
serves any entity on a laptop or a cluster.
"""

from scdflow.spec import CUSTOMER, PARITY, SAFE, EntitySpec, MergeOptions, RunContext

__all__ = ["CUSTOMER", "PARITY", "SAFE", "EntitySpec", "MergeOptions", "RunContext"]
