-- Distinct invoice lines over all columns.
SELECT DISTINCT * FROM liquor_invoices
