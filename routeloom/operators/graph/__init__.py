"""Iterative graph algorithms over edge DataFrames with ``source`` and ``target`` columns.

Every iteration ends in a reliable checkpoint, which truncates lineage and lets a job recover from
executor loss without starting over. Only a few aggregates per iteration are sent to the driver.
"""

from routeloom.operators.graph.components import component_labels, connected_components
from routeloom.operators.graph.paths import cheapest_paths
from routeloom.operators.graph.ranking import page_rank

__all__ = ["cheapest_paths", "component_labels", "connected_components", "page_rank"]
