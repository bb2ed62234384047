"""Shred XML setting documents into typed rows.

Each document is parsed once, inside the executors, in Arrow batches
(``mapInPandas``): Spark's built-in ``xpath`` functions abort the whole job on
a document that is not well-formed, and ``from_xml`` accepts some documents
that are not (content after the root element), so neither can tell which
stored documents are broken. The helper below only splits a document into
raw attribute text; all typing, validation and joining is done afterwards
with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType


def shred_elements(df: DataFrame, xml_col: str, parent: str, child: str,
                   attributes: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per ``//parent/child`` element of each document.

    Output columns: ``keep`` columns, ``well_formed`` (NULL when the document
    is NULL), ``parse_error``, ``node_index`` (1-based document position,
    NULL on the single row emitted for a document without such elements) and
    one text column per entry of ``attributes`` (output name -> attribute
    name; NULL when the attribute is missing, empty text kept).
    """
    keep = list(keep)
    in_schema = df.select(*keep, F.col(xml_col).alias("__xml")).schema
    fields = [in_schema[c] for c in keep] + [
        StructField("well_formed", BooleanType()),
        StructField("parse_error", StringType()),
        StructField("node_index", IntegerType()),
    ] + [StructField(name, StringType()) for name in attributes]
    out_schema = StructType(fields)
    attr_items = list(attributes.items())

    # Helpers live inside this function so the task closure carries them and
    # executors need not import this package.
    def local_name(tag) -> str:
        return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""

    def elements(doc: str) -> list:
        """``//parent/child`` elements in document order."""
        root = ElementTree.fromstring(doc)
        found = []
        stack = [(root, None)]
        while stack:
            el, par = stack.pop()
            if (par is not None and local_name(el.tag) == child
                    and local_name(par.tag) == parent):
                found.append(el)
            stack.extend((c, el) for c in reversed(list(el)))
        return found

    def shred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                base = list(rec[:-1])
                doc = rec[-1]
                if doc is None:
                    rows.append(base + [None, None, None] + [None] * len(attr_items))
                    continue
                try:
                    nodes = elements(doc)
                except ElementTree.ParseError as exc:
                    rows.append(base + [False, str(exc), None] + [None] * len(attr_items))
                    continue
                if not nodes:
                    rows.append(base + [True, None, None] + [None] * len(attr_items))
                for i, node in enumerate(nodes, start=1):
                    rows.append(base + [True, None, i] + [node.get(a) for _, a in attr_items])
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return df.select(*keep, F.col(xml_col).alias("__xml")).mapInPandas(shred, out_schema)
