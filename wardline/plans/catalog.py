"""Every packaged job by name, for command-line runs and tests."""

from __future__ import annotations

from wardline.plans import (apply, audits, changes, cleaning, datasets, imports, latency, listings, lookups, reports,
                            streams)

JOBS = {
    "revenue_report": reports.revenue_report,
    "revenue_report_page": reports.revenue_report_pages,
    "revenue_report_doc": reports.revenue_report_doc,
    "doctor_completed_revenue": reports.doctor_completed_revenue,
    "doctor_appointment_count": reports.doctor_appointment_count,
    "doctor_workload": reports.doctor_workload,
    "doctor_workload_filtered": reports.doctor_workload_filtered,
    "doctor_workload_doc": reports.doctor_workload_doc,
    "doctor_workload_approx": reports.doctor_workload_approx,
    "medication_trends": reports.medication_trends,
    "medication_trends_doc": reports.medication_trends_doc,
    "doctor_availability": reports.doctor_availability,
    "checkout_totals": reports.checkout_totals,
    "list_patients": listings.list_patients,
    "list_departments": listings.list_departments,
    "patients_by_gender": listings.patients_by_gender,
    "list_doctors": listings.list_doctors,
    "list_appointments": listings.list_appointments,
    "list_billing": listings.list_billing,
    "list_prescriptions": listings.list_prescriptions,
    "search_patients": listings.search_patients,
    "search_doctors": listings.search_doctors,
    "linked_appointments": listings.linked_appointments,
    "patient_history": listings.patient_history,
    "patient_history_doc": listings.patient_history_doc,
    "match_search_terms": listings.match_search_terms,
    "paginate": listings.paginate,
    "check_constraints": audits.check_constraints,
    "check_unique_keys": audits.check_unique_keys,
    "check_foreign_keys": audits.check_foreign_keys,
    "check_appointment_rules": audits.check_appointment_rules,
    "check_birth_dates": audits.check_birth_dates,
    "find_duplicate_patients": audits.find_duplicate_patients,
    "conflict_audit": audits.conflict_audit,
    "check_request_values": audits.check_request_values,
    "latency_histogram": latency.latency_histogram,
    "latency_slo_report": latency.latency_slo_report,
    "latency_slo_by_operation": latency.latency_slo_by_operation,
    "latency_slo_report_approx": latency.latency_slo_report_approx,
    "status_check_rates": latency.status_check_rates,
    "latest_bill": lookups.latest_bill,
    "latest_prescription": lookups.latest_prescription,
    "latest_booking": lookups.latest_booking,
    "assign_ids": lookups.assign_ids,
    "parse_api_requests": changes.parse_api_requests,
    "register_patients": changes.register_patients,
    "register_patients_doc": changes.register_patients_doc,
    "register_doctors": changes.register_doctors,
    "register_doctors_doc": changes.register_doctors_doc,
    "book_appointments": changes.book_appointments,
    "book_appointments_doc": changes.book_appointments_doc,
    "update_appointment_status": changes.update_appointment_status,
    "update_appointment_status_doc": changes.update_appointment_status_doc,
    "cancel_appointments": changes.cancel_appointments,
    "checkout": changes.checkout,
    "checkout_doc": changes.checkout_doc,
    "delete_appointments": changes.delete_appointments,
    "delete_patients": changes.delete_patients,
    "delete_doctors": changes.delete_doctors,
    "delete_patients_doc": changes.delete_patients_doc,
    "check_column_types": imports.check_column_types,
    "csv_import_upsert": imports.csv_import_upsert,
    "deduplicate_dataset": cleaning.deduplicate_dataset,
    "check_contracts": cleaning.check_contracts,
    "quality_audit": cleaning.quality_audit,
    "export_dataset_csv": datasets.export_dataset_csv,
    "export_results_json": datasets.export_results_json,
    "migrate_to_documents": datasets.migrate_to_documents,
    "reset_dataset": datasets.reset_dataset,
    "generate_dataset": datasets.generate_dataset,
    "stream_booking_decisions": streams.stream_booking_decisions,
    "stream_latency_histogram": streams.stream_latency_histogram,
    "apply_api_requests": apply.apply_api_requests,
}
