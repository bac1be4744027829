"""Column expressions shared by the jobs; all are JVM built-ins (no Python UDFs)."""

from kantor.functions.columns import *
