"""Tests for the forecourt library."""

import pytest

pytest.register_assert_rewrite("tests.support")
