"""Builders for scalar expressions as Spark SQL strings.

A SQL string reaches the JVM in one call, while the equivalent ``Column`` tree takes one per node.
This matters for streaming queries, which are replanned for every micro-batch.
"""
