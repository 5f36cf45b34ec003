"""Tests for the library. All names, accounts and payments are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
