-- Pathology reports of the document store.
SELECT * FROM study_documents WHERE doc_type = 'Pathology Report'
