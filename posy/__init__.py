"""posy: purchase suggestions and customer segmentation for a flower shop, as Spark jobs.

``posy.plans.jobs`` holds one function per job over a folder of tables;
``posy.operators`` holds the DataFrame operators the jobs compose.
"""
