SELECT submission.change_id, submission.invoice_id,
       submission.changed_at + INTERVAL 168 HOUR AS deadline, min(decision.changed_at) AS decided_at
FROM invoice_changes submission
LEFT JOIN (SELECT * FROM invoice_changes WHERE op = 'D' OR status <> 'Pending') decision
    ON decision.invoice_id = submission.invoice_id
   AND (decision.changed_at, decision.change_id) > (submission.changed_at, submission.change_id)
WHERE submission.op = 'I' AND submission.status = 'Pending'
  AND deadline < (SELECT max(changed_at) FROM invoice_changes)
GROUP BY 1, 2, 3
HAVING (decided_at <= deadline) IS NOT TRUE
