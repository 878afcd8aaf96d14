"""Sharing out a source's tables among prompts, so that linked tables stay together.

A language model sees more in a catalog that fits well into one prompt. Tables
that links connect share a prompt if they are few enough. Larger groups are cut
where few links run.
"""

from __future__ import annotations

from collections import Counter
from heapq import heapify, heappop, heappush
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablecairn.operators.graph import table_graph

#: Tables of one prompt at most.
TABLES_PER_PROMPT = 20


def _connected_parts(links: dict[str, set[str]], limit: int) -> list[list[str]]:
    """Connected parts of at most ``limit`` tables that leave few links between them.

    A part starts at a table with few links and takes in the table that has
    fewest links elsewhere for those it has into the part. So tables at the edge
    come along with their neighbour before the part grows past it.
    """
    free = {table: len(near) for table, near in links.items()}  # links to tables that have no part yet
    starts = [(n, table) for table, n in free.items()]
    heapify(starts)
    parts = []
    while free:
        n, start = heappop(starts)
        if free.get(start) != n:  # an older entry of a table that has since lost a neighbour or found a part
            continue
        part, into, edge = [], Counter(), [(0, start)]
        while edge and len(part) < limit:
            table = heappop(edge)[1]
            if table not in free:
                continue
            del free[table]
            part.append(table)
            for near in links[table] & free.keys():
                free[near] -= 1
                into[near] += 1
                heappush(edge, (free[near] - into[near], near))
                heappush(starts, (free[near], near))
        parts.append(part)
    return parts


def _joined(parts: list[list[str]], links: dict[str, set[str]], limit: int) -> list[list[str]]:
    """Put parts together while two linked ones fit, those with most links between them first."""
    while True:
        part_of = {table: number for number, part in enumerate(parts) for table in part}
        between = Counter((part_of[a], part_of[b]) for a in links for b in links[a] if part_of[a] < part_of[b])
        joined = set()
        for (a, b), _ in sorted(between.items(), key=lambda item: (-item[1], item[0])):
            if not {a, b} & joined and len(parts[a]) + len(parts[b]) <= limit:
                parts[a] = parts[a] + parts[b]
                parts[b] = []
                joined |= {a, b}
        parts = [part for part in parts if part]
        if not joined:
            return parts


def _filled(parts: list[list[str]], limit: int) -> list[list[str]]:
    """Prompts of whole parts, each put into the first with room. So no two prompts would fit into one."""
    prompts: list[list[str]] = []
    roomy = {size: 0 for size in range(1, limit + 1)}  # the first prompt that may have room for a part of a size
    for part in sorted(parts, key=lambda part: (-len(part), min(part))):
        place = roomy[len(part)]
        while place < len(prompts) and len(prompts[place]) + len(part) > limit:
            place += 1
        roomy[len(part)] = place
        if place == len(prompts):
            prompts.append([])
        prompts[place] = prompts[place] + part
    return prompts


def prompt_parts(columns: DataFrame, constraints: DataFrame, limit: int = TABLES_PER_PROMPT) -> DataFrame:
    """``source_id, table_name, prompt_no``: each table's prompt, numbered from 1 in each source.

    Links are foreign keys between two tables of the catalog. Spark shares out
    the sources. One task handles the table names and links of a whole source,
    never its data.
    """
    nodes, edges = table_graph(columns, constraints)
    near = edges.groupBy("source_id", F.col("a").alias("table_name")).agg(F.collect_set("b").alias("near"))

    def share_out(tables: pd.DataFrame) -> pd.DataFrame:
        links = {name: set() if found is None else set(found) for name, found in zip(tables["table_name"], tables["near"])}
        prompts = _filled(_joined(_connected_parts(links, limit), links, limit), limit)
        numbers = chain.from_iterable([number] * len(prompt) for number, prompt in enumerate(prompts, 1))
        return pd.DataFrame({"source_id": tables["source_id"].iloc[0], "table_name": list(chain(*prompts)), "prompt_no": list(numbers)})

    return nodes.join(near, ["source_id", "table_name"], "left").groupBy("source_id").applyInPandas(
        share_out, "source_id bigint, table_name string, prompt_no int")
