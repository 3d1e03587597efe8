"""Column expressions shared by training, scoring and the exploratory reports."""

from wagecast.functions.columns import *
