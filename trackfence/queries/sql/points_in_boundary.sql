-- Every fix, tested against its project's boundary.
SELECT fix_id, project_id, fence, contained AS inside FROM tested_locations l
