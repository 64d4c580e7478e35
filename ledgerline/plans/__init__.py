"""Business logic, with one package per domain.

In each package, `jobs` contains the entry points that read inputs and write results, `check_sql` contains equivalent
reference SQL for the tests, and the other modules contain DataFrame transformations.
"""
