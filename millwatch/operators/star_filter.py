"""Dashboard filters over the whole star model.

A filter keeps the matching rows of its own table and passes along the model's relations, each in
its direction: a table that it reaches keeps the rows with a kept partner. All filters are carried
together, as one column each, so every relation is joined once however many filters there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.operators.joins import lookup
from millwatch.operators.kpis import LOW_BATTERY_THRESHOLD


@dataclass(frozen=True)
class Relation:
    """Filters pass from `source` to `target` where their keys are exactly equal."""

    source: str
    target: str
    key: str


@dataclass(frozen=True)
class Filter:
    name: str
    table: str
    keeps: Column


RELATIONS = (
    Relation("sites", "machines", "site_id"),
    Relation("machines", "windows", "machine_id"),
    Relation("machines", "states", "machine_id"),
    Relation("states", "sensors", "sensor_id"),
    Relation("sensors", "states", "sensor_id"),
)


def _mark(name: str) -> str:
    return f"_kept_{name}"


def routes(filters: list[Filter], relations: tuple[Relation, ...] = RELATIONS) -> dict[Relation, list[str]]:
    """The filters that pass along each relation. A filter reaches a table once, by the shortest
    way, and never returns to its own."""
    found: dict[Relation, list[str]] = {}
    for f in filters:
        reached, edge = {f.table}, [f.table]
        while edge:
            table = edge.pop(0)
            for relation in relations:
                if relation.source == table and relation.target not in reached:
                    found.setdefault(relation, []).append(f.name)
                    reached.add(relation.target)
                    edge.append(relation.target)
    return found


def _pass_on(source: DataFrame, target: DataFrame, key: str, names: list[str]) -> DataFrame:
    """`target` with the marks of the given filters taken from its partners in `source`."""
    marks = [_mark(n) for n in names]
    partners = source.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.bool_or(m).alias(m) for m in marks])
    return lookup(target, partners, key).withColumns({m: F.coalesce(m, F.lit(False)) for m in marks})


def mark_kept(tables: dict[str, DataFrame], filters: list[Filter], relations: tuple[Relation, ...] = RELATIONS) -> dict[str, DataFrame]:
    """The tables with a column `_kept_<filter>` for each filter, true where it keeps the row."""
    marked = dict(tables)
    for f in filters:
        marked[f.table] = marked[f.table].withColumn(_mark(f.name), F.coalesce(f.keeps, F.lit(False)))
    waiting = routes(filters, relations)
    while waiting:
        ready = {r: [n for n in names if _mark(n) in marked[r.source].columns] for r, names in waiting.items()}
        # Wait for all filters of a relation if possible, to join it only once.
        relation = next((r for r in waiting if ready[r] == waiting[r]), None) or next(r for r in waiting if ready[r])
        marked[relation.target] = _pass_on(marked[relation.source], marked[relation.target], relation.key, ready[relation])
        waiting[relation] = [n for n in waiting[relation] if n not in ready[relation]]
        if not waiting[relation]:
            del waiting[relation]
    unreached = {name: [_mark(f.name) for f in filters if _mark(f.name) not in table.columns] for name, table in marked.items()}
    return {name: table.withColumns({m: F.lit(True) for m in unreached[name]}) for name, table in marked.items()}


def _measured(table: DataFrame, selections: dict[str, Column], measures: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """The measures over the rows that each selection keeps, one row per selection, in one pass."""
    per_selection = [
        F.struct(F.lit(name).alias("filter_name"), *[measure(kept).alias(c) for c, measure in measures.items()])
        for name, kept in selections.items()
    ]
    return table.agg(F.array(*per_selection).alias("found")).select(F.inline("found"))


def filtered_measures(tables: dict[str, DataFrame], filters: list[Filter], together: str = "all") -> DataFrame:
    """Rows left in each table and the dashboard's four measures, for each filter alone and, in the
    row named `together`, for all of them at once. `tables` are sites, machines, sensors, windows
    and states."""
    selections = {f.name: F.col(_mark(f.name)) for f in filters}
    every = F.lit(True)
    for kept in selections.values():
        every = every & kept
    selections[together] = every

    measures: dict[str, dict] = {name: {f"n_{name}": F.count_if} for name in ("sites", "machines", "sensors", "windows", "states")}
    measures["windows"] |= {
        "n_anomalies_windowed": lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n_anomalies"))), F.lit(0)).cast("long"),
        "mean_of_window_means": lambda kept: F.avg(F.when(kept, F.col("avg_value"))),
    }
    measures["states"] |= {
        "n_low_battery": lambda kept: F.count_if(kept & (F.col("latest_battery_pct") < F.lit(LOW_BATTERY_THRESHOLD))),
        "n_anomalous_sensors": lambda kept: F.count_if(kept & F.col("latest_is_anomaly")),
    }
    marked, found = mark_kept(tables, filters), None
    for name, wanted in measures.items():
        part = _measured(marked[name], selections, wanted)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    columns = [c for wanted in measures.values() for c in wanted]
    order = sorted(columns, key=lambda c: c not in {f"n_{name}" for name in measures})
    return found.groupBy("filter_name").agg(*[F.max(c).alias(c) for c in order])
