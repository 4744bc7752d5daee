"""edumart: market sizing and segmentation of higher education on Spark.

Loads census, registry and quality editions into typed landing tables, overlays
a vendor's contracts and commercial groupings, publishes an institution mart and
a course mart that blend on (cod_ies, nu_ano_censo), and answers the sales
questions (whitespace, renewal risk, group and holding views, cross-sell) as
DataFrame functions.
"""

__version__ = "0.1.0"
