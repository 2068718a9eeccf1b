-- specimens as read back from comma-separated text (empty text reads as NULL).
SELECT row_ord, nullif(bems_id, '') AS bems_id, nullif(participant_id, '') AS participant_id, nullif(collection_date, '') AS collection_date, nullif(specimen_type, '') AS specimen_type, nullif(site, '') AS site FROM specimens
