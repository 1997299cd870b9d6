-- Top-ups with numeric NULLs as 0 and text NULLs as ''.
SELECT COALESCE(TransID, 0) AS TransID, COALESCE(AccountID, 0) AS AccountID, COALESCE(GameCode, '') AS GameCode,
       COALESCE(OSType, 0) AS OSType, COALESCE(OsName, '') AS OsName, COALESCE(PackageID, '') AS PackageID,
       TopupDate, COALESCE(TopupDesc, '') AS TopupDesc, COALESCE(PaymentType, '') AS PaymentType,
       COALESCE(PaymentName, '') AS PaymentName, COALESCE(TopupAmount, 0) AS TopupAmount
FROM topups
