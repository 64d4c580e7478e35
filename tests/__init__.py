"""Tests for ledgerline."""

import pytest

pytest.register_assert_rewrite("tests.tables")
