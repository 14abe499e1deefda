-- Variables and participant count of each phenotype file.
SELECT class_file, list_sort(list(DISTINCT variable)) AS variables, count(DISTINCT participant_id) AS n_participants
FROM phenotype_cell GROUP BY class_file
