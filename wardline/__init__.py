"""wardline: hospital back-office analytics as Spark DataFrame jobs.

Reports, listings, searches, integrity audits, batch registry changes,
CSV/JSON input and output and request-latency summaries over the seven
registry tables (departments, patients, doctors, doctor_specializations,
appointments, prescriptions, billing) plus the request log and API
request tables.

Layout:
    functions/  column expressions shared by every job (names, times, rules)
    operators/  DataFrame-in, DataFrame-out building blocks
    sources/    table loading, request parsing, CSV and JSON input/output
    plans/      end-to-end jobs over a dataset folder, with fixed parameters
    streaming/  Structured Streaming forms of booking and latency jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
