"""The models and reports, as DataFrame -> DataFrame compositions, with reference SQL beside them.

``staging`` (flatten and latest-wins per feed), ``warehouse`` (dimensions and facts), the transit,
incident, weather and feed reports, ``quality`` (assertions and payload checks) and ``build``
(full warehouse rebuild). ``<name>.sql`` files hold DuckDB SQL for the same queries, loaded with
``reference_sql``.
"""
