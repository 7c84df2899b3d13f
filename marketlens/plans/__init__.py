"""The marketplace analyses, one module per subject.

* :mod:`~marketlens.plans.geography` - where buyers and sellers are;
* :mod:`~marketlens.plans.demand` - which categories each city buys;
* :mod:`~marketlens.plans.coverage` - which categories a city's sellers cover;
* :mod:`~marketlens.plans.payments` - how orders are paid;
* :mod:`~marketlens.plans.reviews` - how categories are reviewed;
* :mod:`~marketlens.plans.catalog` - catalogue sizes and training examples;
* :mod:`~marketlens.plans.audit` - row counts and dangling join keys;
* :mod:`~marketlens.plans.reports` - the written reports;
* :mod:`~marketlens.plans.run` - every report and the classifier in one resumable run.

Each query takes ``(spark, source, **parameters)``, where ``source`` is a
folder of Parquet tables or a :class:`~marketlens.sources.tables.Marketplace`.
"""
