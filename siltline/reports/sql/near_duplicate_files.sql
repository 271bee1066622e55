SELECT file_a, file_b, keys_a, keys_b, shared / (keys_a + keys_b - shared) AS similarity
FROM file_overlaps
WHERE file_a < file_b AND 5 * shared >= 4 * (keys_a + keys_b - shared)
