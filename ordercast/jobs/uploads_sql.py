"""Reference SQL (DuckDB dialect) for the upload jobs that need no workbook decoding."""

# Per upload: MD5 of the bytes, uploads sharing it, the first of them, and whether another
# upload under the same name has other bytes.
FINGERPRINT_UPLOADS_SQL = """
WITH h AS (SELECT file_id, file_name, md5(content) AS md5 FROM upload_files)
SELECT file_id, file_name, md5,
       COUNT(*) OVER (PARTITION BY md5) AS copies,
       MIN(file_id) OVER (PARTITION BY md5) AS first_file_id,
       EXISTS (SELECT 1 FROM h o WHERE o.file_name = h.file_name AND o.md5 <> h.md5) AS name_reused
FROM h"""
