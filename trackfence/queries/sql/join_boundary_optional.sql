-- Every fix with its sort of boundary.
SELECT fix_id, project_id, coalesce(fence, 'no_row') AS fence FROM locations LEFT JOIN fences f USING (project_id)
