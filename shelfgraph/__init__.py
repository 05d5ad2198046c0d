"""Property-graph analytics over retail purchase data, on Spark DataFrames.

Purchases, resales and customer locations become node and edge tables with
deterministic keyed upserts; graph algorithms (shortest path, PageRank,
Louvain, Jaccard similarity, Adamic-Adar), a great-circle nearest-neighbour
search, market-basket analysis and schema profiling run on them as Spark jobs.
"""
